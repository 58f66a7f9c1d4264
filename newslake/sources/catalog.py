"""Layered tables (bronze, silver, gold, platinum) as Parquet folders with a catalog.

A :class:`Lake` keeps each table at ``<root>/<layer>/<table>`` and registers it in the
session catalog as an external table ``<layer>.<table>``; dropping a catalog entry
never deletes data. Overwrites replace a table's rows in place, optionally widening its
schema with the new frame's extra columns. Plain Parquet has no transaction log, so one
writer per table is assumed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.schemas import BRONZE_COLUMNS
from newslake.session import list_dirs, path_exists

LAYERS = ("bronze", "silver", "gold", "platinum")
#: Table property that names the lake of a catalog entry.
OWNER = "newslake.root"
log = logging.getLogger(__name__)

_ACTOR = {
    "code": "full code of {}", "name": "name of {} as reported", "countrycode": "country that {} belongs to",
    "knowngroupcode": "known organisation of {}", "ethniccode": "ethnic group of {}",
    "religion1code": "first religion of {}", "religion2code": "second religion of {}",
    "type1code": "main role of {}", "type2code": "second role of {}", "type3code": "third role of {}",
}
_PLACE = {
    "type": "how exactly {} is located", "fullname": "readable name of {}", "countrycode": "FIPS 10-4 country of {}, used by the region filter",
    "adm1code": "first-level region of {}", "lat": "latitude of {} as text, cast for the map", "long": "longitude of {} as text, cast for the map",
    "featureid": "gazetteer id of {}",
}

#: What each column of the bronze table holds and how the later layers use it.
BRONZE_COMMENTS = {
    "globaleventid": "id of the event, kept when a later file exports it again",
    "sqldate": "day of the event, YYYYMMDD; may lie long before the file's day",
    "monthyear": "month of the event, YYYYMM", "year": "year of the event", "fractiondate": "day of the event as a fraction of its year",
    **{f"actor{n}{field}": text.format(f"the {who} actor") for n, who in ((1, "acting"), (2, "affected")) for field, text in _ACTOR.items()},
    "isrootevent": "1 if the event leads its article", "eventcode": "kind of event, most exact code",
    "eventbasecode": "kind of event, middle level", "eventrootcode": "kind of event, top level",
    "quadclass": "1 or 2 cooperation, 3 or 4 conflict", "goldsteinscale": "expected effect on stability, -10 to 10",
    "nummentions": "mentions found on the first day", "numsources": "sources found on the first day",
    "numarticles": "articles found on the first day", "avgtone": "average tone of those articles",
    **{f"{geo}_{field}": text.format(what) for geo, what in (("actor1geo", "the acting actor's place"), ("actor2geo", "the affected actor's place"),
                                                              ("actiongeo", "the event's place")) for field, text in _PLACE.items()},
    "dateadded": "when the event entered the feed", "sourceurl": "article of the event; its MD5 is the article id",
    "_rescued_data": "fields of a malformed line, as JSON", "input_file_name": "export file of the row; its name gives the file's day",
}


class Lake:
    """Tables of the four layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _schema(self, layer: str) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def create_layers(self) -> None:
        """Create the layer schemas in the catalog, located below the root."""
        for layer in LAYERS:
            self._schema(layer)

    def _register(self, layer: str, name: str) -> None:
        if not self.register:
            return
        self._schema(layer)
        if self._may_register(layer, name):
            self.spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{self.path(layer, name)}' "
                           f"TBLPROPERTIES ('{OWNER}' = '{self.root}')")

    def _owner(self, layer: str, name: str) -> str | None:
        """The root of the lake that registered the table; None for any other table."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect()
        return next((r["value"] for r in rows if r["key"] == OWNER), None)

    def _may_register(self, layer: str, name: str) -> bool:
        """Make room for a catalog entry; False where somebody else's table has the name.

        Entries that a lake made point at files outside the catalog, so dropping one deletes
        no data. Any other table stays as it is, and this lake's is reached by its path.
        """
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return True
        if self._owner(layer, name) is None:
            log.warning("%s.%s exists and is not a lake table; it is left alone", layer, name)
            return False
        self.spark.sql(f"DROP TABLE {layer}.{name}")
        return True

    def create_bronze(self) -> None:
        """Create the empty, commented bronze events table if it does not exist."""
        path = self.path("bronze", "events")
        if not path_exists(self.spark, path):
            schema = ", ".join(f"`{c}` STRING" + (f" COMMENT '{BRONZE_COMMENTS[c].replace("'", chr(92) + "'")}'"
                                                  if c in BRONZE_COMMENTS else "")
                               for c in BRONZE_COLUMNS)
            self._schema("bronze")
            if self._may_register("bronze", "events"):
                self.spark.sql(f"CREATE TABLE bronze.events ({schema}) USING parquet "
                               f"COMMENT 'Raw daily event exports, one row per line' LOCATION '{path}' "
                               f"TBLPROPERTIES ('{OWNER}' = '{self.root}')")

    def describe(self, layer: str, name: str) -> DataFrame:
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}")

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def load(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def overwrite(self, df: DataFrame, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        """Replace the table's rows with ``df``.

        With ``merge_schema`` the table keeps its existing columns first and gains the
        frame's new columns after them; old columns missing from ``df`` become null.
        The old schema comes from metadata only, so the table is never read while it
        is being replaced.
        """
        path = self.path(layer, name)
        out = df
        if merge_schema and path_exists(self.spark, path):
            old_schema = self.spark.read.parquet(path).schema
            empty = self.spark.createDataFrame([], old_schema)
            out = empty.unionByName(df, allowMissingColumns=True)
        out.write.mode("overwrite").parquet(path)
        self._register(layer, name)
        return self.load(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows; a catalogued table keeps its definition (columns are matched by name)."""
        if self.register and self.spark.catalog.tableExists(f"{layer}.{name}") and self._owner(layer, name) == self.root:
            columns = self.spark.table(f"{layer}.{name}").columns
            df.select(*columns).write.insertInto(f"{layer}.{name}")
            return
        df.write.mode("append").parquet(self.path(layer, name))
        self._register(layer, name)

    def tables(self) -> list[tuple[str, str]]:
        """``(layer, table)`` for every table folder of the four layers."""
        out = []
        for layer in LAYERS:
            for name in list_dirs(self.spark, f"{self.root}/{layer}"):
                if not name.startswith(("_", ".")):
                    out.append((layer, name))
        return out

    def table_scan(self) -> DataFrame:
        """One row per published table: layer, table name and the rows it holds."""
        frames = [self.load(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(layer).alias("layer"), F.lit(f"{layer}.{name}").alias("table_name"),
                          "row_count")
                  for layer, name in self.tables()]
        if not frames:
            return self.spark.createDataFrame([], "layer string, table_name string, row_count bigint")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


def layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the four layer schemas and the commented bronze table below ``root``;
    return the bronze table's extended description."""
    lake = Lake(spark, root)
    lake.create_layers()
    lake.create_bronze()
    return lake.describe("bronze", "events")
