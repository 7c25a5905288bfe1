"""Lookups against HTTP APIs, landed as raw responses.

A lookup turns a DataFrame of keys into landed rows ``(key columns..., request, status,
body, requested_at)``; parsing happens later with :mod:`landfall.sources.landed`, so a
retry or a second action never needs to call the API again. Keys are de-duplicated first
(an artist with three genres is fetched once).

Two transports produce the same landed rows:

* a callable ``(url, params) -> (status, body)``, run inside the tasks with
  ``mapInPandas``; the number of partitions bounds the concurrent requests. An HTTP
  transport is provided; it has no retries of its own (Spark retries failed tasks) and
  must be given credentials by the caller, never through a column.
* :class:`Recorded`, responses landed earlier, matched to the requests with an equi-join
  (the newest response per request). This re-runs a load offline against what the API
  answered.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.nested import compose_lookup_key

# Item types the catalog search accepts.
SEARCH_ITEM_TYPES = ("album", "artist", "playlist", "track", "show", "episode", "audiobook")
SEARCH_LIMIT = 2
GEOCODE_LIMIT = 5
ALBUM_PAGE_SIZE = 20

Transport = Callable[[str, dict], tuple[int, str | None]]


@dataclass(frozen=True)
class Recorded:
    """Earlier landed responses: ``key_cols`` identify the request, ``status`` and ``body``
    its answer, ``requested_at`` (ties by ``request_id``) picks the newest. A request that was
    never answered gets the status ``missing``."""

    landed: DataFrame
    key_cols: tuple[str, ...]
    missing: int = 0


def validate_item_type(item_type: str) -> str:
    if item_type not in SEARCH_ITEM_TYPES:
        raise ValueError(f"invalid item type {item_type!r}; expected one of {SEARCH_ITEM_TYPES}")
    return item_type


# Status landed when no HTTP response arrived at all (connection error, timeout).
NO_RESPONSE = 0


def asked_wait(retry_after: str | None) -> float:
    """Seconds that a ``Retry-After`` header asks to wait: a number, or the time until a date."""
    if not retry_after:
        return 0.0
    try:
        return max(0.0, float(retry_after))
    except ValueError:
        pass
    try:
        return max(0.0, parsedate_to_datetime(retry_after).timestamp() - time.time())
    except ValueError:
        return 0.0


def http_transport(headers: dict[str, str] | None = None, timeout: float = 30.0) -> Transport:
    """GET with query parameters over HTTPS; answers ``(status, body text)``.

    An HTTP error keeps its status and body; a request that got no response (connection
    refused, timeout) lands as status ``NO_RESPONSE`` with the error text, so it is
    classified as a failed request instead of failing the job. Where an answer asks to wait
    (``Retry-After``), the task's next request waits that long.
    """
    hdrs = dict(headers or {})
    pause = {"until": 0.0}

    def get(url: str, params: dict) -> tuple[int, str | None]:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        req = urllib.request.Request(full, headers=hdrs)
        while (left := pause["until"] - time.time()) > 0:
            time.sleep(left)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            pause["until"] = max(pause["until"], time.time() + asked_wait(err.headers.get("Retry-After")))
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return NO_RESPONSE, f"no response: {err}"

    return get


def _request_column(url: Column, params: Column) -> Column:
    return F.struct(url.alias("url"), params.alias("params"))


def _call(
    keys: DataFrame,
    key_cols: Sequence[str],
    transport: Transport,
    num_partitions: int | None,
    requests_per_task: int = 1,
) -> DataFrame:
    fields = ", ".join(f"{k} {t}" for k, t in keys.select(*key_cols).dtypes)
    schema = f"{fields}, request string, status int, body string, requested_at timestamp_ntz"

    def one(url: str, params: str | None) -> tuple[int, str | None, _dt.datetime, str]:
        p = json.loads(params) if params else {}
        stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        status, body = transport(url, p)
        return status, body, stamp, f"{url}?{urllib.parse.urlencode(p)}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, requests_per_task)) as pool:
            for batch in batches:
                answers = list(pool.map(one, batch["_url"], batch["_params"]))
                statuses = [a[0] for a in answers]
                bodies = [a[1] for a in answers]
                stamps = [a[2] for a in answers]
                texts = [a[3] for a in answers]
                out = batch[list(key_cols)].copy()
                out["request"] = texts
                out["status"] = pd.array(statuses, dtype="Int32")
                out["body"] = bodies
                out["requested_at"] = stamps
                yield out

    spread = keys.repartition(num_partitions or keys.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(fetch, schema)


def _replay(keys: DataFrame, key_cols: Sequence[str], recorded: Recorded, carry: Sequence[str]) -> DataFrame:
    landed = recorded.landed
    renamed = landed.select(
        *[F.col(src).alias(dst) for src, dst in zip(recorded.key_cols, key_cols)],
        "status", "body", "requested_at", "request_id",
    )
    w = Window.partitionBy(*key_cols).orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    newest = renamed.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "request_id")
    return keys.join(newest, list(key_cols), "left").withColumn("status", F.coalesce("status", F.lit(recorded.missing))).select(
        *carry, *key_cols,
        F.concat(F.col("_url"), F.lit("?"), F.col("_query")).alias("request"),
        "status", "body", "requested_at",
    )


def lookup(
    keys: DataFrame,
    key_cols: Sequence[str],
    url: Column,
    params: dict[str, Column],
    transport: Transport | Recorded,
    num_partitions: int | None = None,
    requests_per_task: int = 1,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Land one request per distinct key: ``url`` and ``params`` are built from the key.

    ``carry`` names columns that are landed with the answer, such as the run that asks; a key is
    requested once for each of their values. With a callable transport, at most ``num_partitions`` tasks call the API at once, each
    with up to ``requests_per_task`` requests in flight, which bounds the request rate.
    """
    param_map = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), v.cast("string"))])
    distinct = keys.select(*carry, *key_cols).distinct()
    req = distinct.select(
        *carry, *key_cols,
        url.alias("_url"),
        F.to_json(param_map).alias("_params"),
        F.array_join(
            F.transform(
                F.map_entries(param_map),
                lambda e: F.concat(e["key"], F.lit("="), F.url_encode(e["value"])),
            ),
            "&",
        ).alias("_query"),
    )
    if isinstance(transport, Recorded):
        return _replay(req, key_cols, transport, carry)
    return _call(req, [*carry, *key_cols], transport, num_partitions, requests_per_task)


API = "https://api.catalog.example/v1"
GEO_API = "https://api.weather.example/geo/1.0/direct"
WEATHER_API = "https://api.weather.example/data/2.5/weather"


def lookup_search(
    keys: DataFrame, query_col: str, transport, item_type: str = "artist", api: str = API, **kw
) -> DataFrame:
    """Keyword search per key, ``SEARCH_LIMIT`` candidates, for a validated item type."""
    validate_item_type(item_type)
    return lookup(
        keys, [query_col], F.lit(f"{api}/search"),
        {"q": F.col(query_col), "type": F.lit(item_type), "limit": F.lit(SEARCH_LIMIT)},
        transport, **kw,
    )


def lookup_children(
    keys: DataFrame, id_col: str, page_col: str, transport, api: str = API, **kw
) -> DataFrame:
    """One album page per (artist id, page): albums only, one market."""
    return lookup(
        keys, [id_col, page_col],
        F.concat(F.lit(f"{api}/artists/"), F.col(id_col), F.lit("/albums")),
        {
            "include_groups": F.lit("album"),
            "market": F.lit("US"),
            "limit": F.lit(ALBUM_PAGE_SIZE),
            "offset": F.col(page_col) * ALBUM_PAGE_SIZE,
        },
        transport, **kw,
    )


def lookup_geocode(
    keys: DataFrame, city_col: str, country_col: str, transport, api: str = GEO_API, **kw
) -> DataFrame:
    """Place name ``'city, country'`` to up to ``GEOCODE_LIMIT`` candidates."""
    return lookup(
        keys, [city_col, country_col], F.lit(api),
        {"q": compose_lookup_key(city_col, country_col), "limit": F.lit(GEOCODE_LIMIT)},
        transport, **kw,
    )


def lookup_observation(
    keys: DataFrame, lat_col: str, lon_col: str, transport, api: str = WEATHER_API, **kw
) -> DataFrame:
    """Current observation in metric units per coordinate pair."""
    return lookup(
        keys, [lat_col, lon_col], F.lit(api),
        {"lat": F.col(lat_col), "lon": F.col(lon_col), "units": F.lit("metric")},
        transport, **kw,
    )


def follow_album_pages(
    artist_ids: DataFrame, id_col: str, transport: Transport, max_pages: int = 1, **kw
) -> DataFrame:
    """Album pages of every artist, following each artist's ``next`` link up to
    ``max_pages`` pages.

    Page 0 is fetched for every distinct id; page ``p`` only for the ids whose page
    ``p - 1`` answered 200 with a ``next`` link. The loop runs at most ``max_pages`` times,
    each a distributed fetch over the ids still paging.
    """
    pending = artist_ids.select(F.col(id_col).alias(id_col)).filter(F.col(id_col).isNotNull()).distinct()
    pending = pending.withColumn("page", F.lit(0))
    landed = None
    for page in range(max_pages):
        fetched = lookup_children(pending, id_col, "page", transport, **kw).checkpoint(eager=True)
        landed = fetched if landed is None else landed.unionByName(fetched)
        if page + 1 == max_pages:
            break
        pending = fetched.filter(
            (F.col("status") == 200) & F.get_json_object("body", "$.next").isNotNull()
        ).select(id_col, (F.col("page") + 1).alias("page"))
        if pending.isEmpty():
            break
    return landed
