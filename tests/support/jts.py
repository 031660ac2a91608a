"""Direct JTS calls on individual geometries, independent of the library's bindings."""

from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException


class Jts:
    def __init__(self, spark):
        self._jvm = spark._jvm
        self._jts = spark._jvm.org.locationtech.jts
        self._reader = self._jts.io.WKTReader()
        self._factory = self._jts.geom.GeometryFactory()
        self._overlay = self._jts.operation.overlayng.OverlayNGRobust
        self.read = cache(self._read)
        self.usable = cache(self._usable)
        self.grown = cache(lambda wkt: self.read(wkt).buffer(0.00001))

    def _read(self, wkt):
        """The geometry, or None if the text is missing or malformed."""
        try:
            return self._reader.read(wkt) if wkt else None
        except (Py4JJavaError, IllegalArgumentException):
            return None

    def _usable(self, wkt):
        geom = self.of_type(wkt, "Polygon")
        return geom if geom is not None and geom.isValid() else None

    def of_type(self, wkt, geom_type):
        """Return the geometry if it is a non-empty ``geom_type`` or its multipart variant, else None."""
        geom = self.read(wkt)
        matches = (
            geom is not None
            and not geom.isEmpty()
            and geom.getGeometryType() in (geom_type, f"Multi{geom_type}")
        )
        return geom if matches else None

    def area(self, wkt):
        return self.usable(wkt).getArea() if self.usable(wkt) else None

    def point(self, x, y):
        return self._reader.read(f"POINT({x!r} {y!r})")

    def box(self, geom):
        envelope = geom.getEnvelopeInternal()
        return (
            envelope.getMinX(),
            envelope.getMinY(),
            envelope.getMaxX(),
            envelope.getMaxY(),
        )

    def collect(self, geoms):
        return self._factory.buildGeometry(list(geoms))

    def union(self, geoms):
        return self._overlay.union(self.collect(geoms)) if geoms else None

    def shared_area(self, geom_a, geom_b):
        return self._overlay.overlay(geom_a, geom_b, 1).getArea()

    def shared_length(self, line, polygon):
        return self._overlay.overlay(line, polygon, 1).getLength()

    def face_areas(self, geoms):
        if not geoms:
            return []
        lines = self._jts.geom.util.LinearComponentExtracter.getGeometry(
            self.collect(geoms), True
        )
        polygonizer = self._jts.operation.polygonize.Polygonizer()
        polygonizer.add(self._overlay.union(lines))
        return [face.getArea() for face in polygonizer.getPolygons()]
