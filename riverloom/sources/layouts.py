"""Indexes and other derived table layouts that are materialized once and read many times."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from riverloom.runtime import get_file_system, new_scratch_path
from riverloom.sources.tables import Tables


@dataclass
class _MaterializationState:
    folder: str | None = None
    lock: threading.Lock = field(default_factory=threading.Lock)


class MaterializedLayout:
    """A directory that ``write`` derives from the ``sources`` tables. It is invalidated when their files change.

    :meth:`publish` commits it to an output directory for reuse by later jobs on that directory. If it has not been
    published, the first job that needs it caches it in the shared directory for the lifetime of the application.
    """

    def __init__(
        self, name: str, sources: tuple[str, ...], write: Callable[[Tables, str], None]
    ):
        self._name = name
        self._sources = sources
        self._write = write
        self._by_application: WeakKeyDictionary[
            object, dict[str, _MaterializationState]
        ] = WeakKeyDictionary()

    def publish(self, tables: Tables) -> str:
        """Rebuild the layout under the output directory, commit it and return its path."""
        layout_dir = tables.new_folder(self._name)
        fingerprint = tables.state(*self._sources)
        self._write(tables, layout_dir)
        tables.commit(exports={self._name: layout_dir}, made_from=fingerprint)
        return layout_dir

    def find(self, tables: Tables) -> str | None:
        """Return the path of an up-to-date layout, or None if there is none."""
        is_published = tables.is_current(self._name, *self._sources)
        for layout_dir in filter(
            None,
            [is_published and tables.paths(self._name)[0], self._made(tables).folder],
        ):
            fs, path = get_file_system(tables.spark, layout_dir)
            if fs.exists(path):
                return layout_dir
        return None

    def find_or_write(self, tables: Tables) -> str:
        """Return the path of an up-to-date layout, writing it if needed. Concurrent jobs wait for the writer."""
        cache_entry = self._made(tables)
        with cache_entry.lock:
            if not (layout_dir := self.find(tables)):
                layout_dir = new_scratch_path(tables.spark, self._name)
                self._write(tables, layout_dir)
                cache_entry.folder = layout_dir
        return layout_dir

    def _made(self, tables: Tables) -> _MaterializationState:
        by_fingerprint = self._by_application.setdefault(tables.spark.sparkContext, {})
        return by_fingerprint.setdefault(
            json.dumps(tables.state(*self._sources)), _MaterializationState()
        )
