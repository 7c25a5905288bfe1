"""Landed API responses: declared body schemas, parsing, and the outcome of each request.

A landed table holds one row per HTTP request with the raw JSON text in ``body``. Bodies
are parsed with ``from_json`` against a declared schema in permissive mode; text that is
not JSON, or not JSON of the declared shape, lands in a corrupt-record field instead of
failing the job. Every request gets one outcome:

``http_error``  status is not 200
``corrupt``     body is null or does not parse
``empty``       it parses but holds no result (no search items, no album items, ``[]``)
``ok``          otherwise
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
# Numbers that end in fixed-point target columns stay text here. Any value then survives
# parsing, and what does not fit its column can be named instead of spoiling the whole body.
NUM = _S


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARTIST = _struct(
    ("id", _S), ("name", _S), ("genres", T.ArrayType(_S)),
    ("followers", _struct(("total", _L))), ("popularity", _I),
)
SEARCH_BODY = _struct(("artists", _struct(("items", T.ArrayType(ARTIST)))), (CORRUPT, _S))

ALBUM = _struct(
    ("id", _S), ("name", _S), ("total_tracks", _I), ("release_date", _S),
    ("artists", T.ArrayType(_struct(("id", _S)))),
)
ALBUM_PAGE_BODY = _struct(("items", T.ArrayType(ALBUM)), (CORRUPT, _S))

GEO_CANDIDATE = _struct(
    ("name", _S), ("country", _S), ("state", _S), ("lat", _D), ("lon", _D),
)
# The geocoder answers with a bare JSON array; it is parsed inside a one-field wrapper
# object so that malformed text is reported in the corrupt-record field like the others.
GEOCODE_BODY = _struct(("candidates", T.ArrayType(GEO_CANDIDATE)), (CORRUPT, _S))

# Current observation, typed for loading into fixed-point target columns.
WEATHER_BODY = _struct(
    ("coord", _struct(("lon", NUM), ("lat", NUM))),
    ("weather", T.ArrayType(_struct(("main", _S)))),
    ("main", _struct(
        ("temp", NUM), ("feels_like", NUM), ("temp_min", NUM), ("temp_max", NUM),
        ("humidity", NUM),
    )),
    ("wind", _struct(("speed", NUM))),
    ("dt", _L),
    ("sys", _struct(("country", _S))),
    ("name", _S),
    (CORRUPT, _S),
)

# Current observation with every scalar as written: doubles stay doubles, integers longs.
WEATHER_DOCUMENT = _struct(
    ("coord", _struct(("lon", _D), ("lat", _D))),
    ("weather", T.ArrayType(_struct(("id", _L), ("main", _S), ("description", _S), ("icon", _S)))),
    ("base", _S),
    ("main", _struct(
        ("temp", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
        ("pressure", _L), ("humidity", _L),
    )),
    ("visibility", _L),
    ("wind", _struct(("speed", _D), ("deg", _L))),
    ("clouds", _struct(("all", _L))),
    ("dt", _L),
    ("sys", _struct(("country", _S), ("sunrise", _L), ("sunset", _L))),
    ("timezone", _L),
    ("id", _L),
    ("name", _S),
    ("cod", _L),
    (CORRUPT, _S),
)

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_json(body: Column, schema: T.StructType, wrap_field: str | None = None) -> Column:
    """Parse JSON text with a declared schema; bad text fills the corrupt-record field.

    ``wrap_field`` parses a bare top-level array as the single field of an object.
    """
    text = F.concat(F.lit(f'{{"{wrap_field}": '), body, F.lit("}")) if wrap_field else body
    return F.from_json(text, schema, _OPTIONS)


def with_document(df: DataFrame, doc: Column, name: str = "doc") -> DataFrame:
    """Add the parsed document as column ``name``, parsed once per row.

    Filters and projections that use several fields of a parsed column would otherwise
    each get their own copy of the parse when the optimizer pushes them down. Emitting the
    document from a one-element generator makes it an input of the operators above, so
    the body is parsed exactly once.
    """
    return df.select(*df.columns, F.explode(F.array(doc)).alias(name))


def parses(doc: Column, body: Column) -> Column:
    """True when the body is present and parsed with the declared schema."""
    return body.isNotNull() & doc.isNotNull() & doc[CORRUPT].isNull()


def outcome(status: Column, parsed_ok: Column, has_result: Column | None) -> Column:
    c = F.when(status != 200, F.lit("http_error")).when(~parsed_ok, F.lit("corrupt"))
    if has_result is not None:
        c = c.when(~has_result, F.lit("empty"))
    return c.otherwise(F.lit("ok"))


def _non_empty(arr: Column) -> Column:
    return arr.isNotNull() & (F.size(arr) > 0)


def parse_searches(df: DataFrame) -> DataFrame:
    """Artist searches with ``doc`` (parsed body), ``items`` and ``outcome``."""
    out = with_document(df, parse_json(F.col("body"), SEARCH_BODY))
    ok = parses(F.col("doc"), F.col("body"))
    items = F.col("doc.artists.items")
    return out.withColumn("parsed", ok).withColumn("items", F.when(ok, items)).withColumn(
        "outcome", outcome(F.col("status"), ok, _non_empty(items))
    )


def parse_album_pages(df: DataFrame) -> DataFrame:
    """Album pages with ``doc``, ``items`` and ``outcome``."""
    out = with_document(df, parse_json(F.col("body"), ALBUM_PAGE_BODY))
    ok = parses(F.col("doc"), F.col("body"))
    items = F.col("doc.items")
    return out.withColumn("parsed", ok).withColumn("items", F.when(ok, items)).withColumn(
        "outcome", outcome(F.col("status"), ok, _non_empty(items))
    )


def parse_geocodes(df: DataFrame) -> DataFrame:
    """Geocoding responses with ``candidates`` (array) and ``outcome``."""
    out = with_document(df, parse_json(F.col("body"), GEOCODE_BODY, "candidates"))
    ok = parses(F.col("doc"), F.col("body")) & F.col("doc.candidates").isNotNull()
    cands = F.col("doc.candidates")
    return out.withColumn("parsed", ok).withColumn("candidates", F.when(ok, cands)).withColumn(
        "outcome", outcome(F.col("status"), ok, _non_empty(cands))
    )


def parse_observations(df: DataFrame, schema: T.StructType = WEATHER_BODY) -> DataFrame:
    """Weather observations with ``doc`` and ``outcome`` (no 'empty' outcome exists)."""
    out = with_document(df, parse_json(F.col("body"), schema))
    ok = parses(F.col("doc"), F.col("body"))
    return out.withColumn("parsed", ok).withColumn(
        "outcome", outcome(F.col("status"), ok, None)
    )


def successful(df: DataFrame) -> DataFrame:
    """Requests answered with status 200 and a body that parses (results or not)."""
    return df.filter((F.col("status") == 200) & F.col("parsed"))
