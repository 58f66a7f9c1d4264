"""Fixed schemas of the feed and of every stored record.

All feed values stay strings in bronze: numbers and dates in the daily exports are
dirty text, and later layers cast only what they compute on.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The 58 columns of the daily event export, in file order.
FEED_COLUMNS = [
    "globaleventid", "sqldate", "monthyear", "year", "fractiondate",
    "actor1code", "actor1name", "actor1countrycode", "actor1knowngroupcode", "actor1ethniccode",
    "actor1religion1code", "actor1religion2code", "actor1type1code", "actor1type2code", "actor1type3code",
    "actor2code", "actor2name", "actor2countrycode", "actor2knowngroupcode", "actor2ethniccode",
    "actor2religion1code", "actor2religion2code", "actor2type1code", "actor2type2code", "actor2type3code",
    "isrootevent", "eventcode", "eventbasecode", "eventrootcode", "quadclass",
    "goldsteinscale", "nummentions", "numsources", "numarticles", "avgtone",
    "actor1geo_type", "actor1geo_fullname", "actor1geo_countrycode", "actor1geo_adm1code",
    "actor1geo_lat", "actor1geo_long", "actor1geo_featureid",
    "actor2geo_type", "actor2geo_fullname", "actor2geo_countrycode", "actor2geo_adm1code",
    "actor2geo_lat", "actor2geo_long", "actor2geo_featureid",
    "actiongeo_type", "actiongeo_fullname", "actiongeo_countrycode", "actiongeo_adm1code",
    "actiongeo_lat", "actiongeo_long", "actiongeo_featureid",
    "dateadded", "sourceurl",
]

#: Feed columns that the silver event table holds as numbers or times; all others stay text.
TYPED_COLUMNS = {
    "globaleventid": "bigint", "sqldate": "date", "monthyear": "int", "year": "int", "fractiondate": "double",
    "isrootevent": "int", "quadclass": "int", "goldsteinscale": "double", "nummentions": "int", "numsources": "int",
    "numarticles": "int", "avgtone": "double", "actor1geo_type": "int", "actor1geo_lat": "double", "actor1geo_long": "double",
    "actor2geo_type": "int", "actor2geo_lat": "double", "actor2geo_long": "double", "actiongeo_type": "int",
    "actiongeo_lat": "double", "actiongeo_long": "double", "dateadded": "timestamp",
}

RESCUE_COLUMN = "_rescued_data"
FILE_COLUMN = "input_file_name"

#: The feed as read from TSV: 58 nullable strings.
FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

#: Bronze rows: the feed, the rescued raw line and the file the row came from.
BRONZE_COLUMNS = FEED_COLUMNS + [RESCUE_COLUMN, FILE_COLUMN]
BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS])

#: An article as the crawler stores it.
ARTICLE_COLUMNS = ["title", "content", "url", "md5_id"]
ARTICLE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ARTICLE_COLUMNS])

#: A row of the export download index.
MANIFEST_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("file_size", T.StringType()),
    T.StructField("md5_hash", T.StringType()),
    T.StructField("date", T.DateType()),
])

#: One stored vector of the index.
VECTOR_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("version", T.LongType()),
])

#: Dimension of article vectors.
VECTOR_DIM = 1536

#: Namespace searched and indexed by default.
DEFAULT_NAMESPACE = "ns1"
