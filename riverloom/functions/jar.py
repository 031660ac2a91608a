"""Builds the jar of geometry bindings. Run ``python -m riverloom.functions.jar`` after editing them."""

from __future__ import annotations

import hashlib
import subprocess
import tempfile
import zipfile
from pathlib import Path

from pyspark.find_spark_home import _find_spark_home

SOURCE_DIR = Path(__file__).parent / "jvm"
JAR = SOURCE_DIR / "riverloom-geometry.jar"


def _sources() -> list[Path]:
    return sorted(SOURCE_DIR.glob("*.java"))


def _source_digest() -> bytes:
    return (
        hashlib.sha256(b"".join(path.read_bytes() for path in _sources()))
        .hexdigest()
        .encode()
    )


def is_current() -> bool:
    """Return whether the jar exists and was built from the current sources."""
    if not zipfile.is_zipfile(JAR):
        return False
    with zipfile.ZipFile(JAR) as jar:
        return jar.comment == _source_digest()


def build() -> Path:
    """Compile the sources against Spark's bundled jars. The build is reproducible."""
    classpath = str(Path(_find_spark_home()) / "jars" / "*")
    with tempfile.TemporaryDirectory() as classes_dir:
        options = ["--release", "17", "-proc:none", "-cp", classpath, "-d", classes_dir]
        subprocess.run(["javac", *options, *map(str, _sources())], check=True)
        with zipfile.ZipFile(JAR, "w") as jar:
            jar.comment = _source_digest()
            for path in sorted(Path(classes_dir).rglob("*.class")):
                entry = zipfile.ZipInfo(path.relative_to(classes_dir).as_posix())
                jar.writestr(entry, path.read_bytes(), zipfile.ZIP_DEFLATED)
    return JAR


if __name__ == "__main__":
    print(build())
