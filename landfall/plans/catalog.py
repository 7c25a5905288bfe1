"""Music catalog jobs: landed artist searches and album pages into keyed tables.

An artist search keeps its first ranked candidate, one row per genre (``genres`` is part
of the key, so an artist with no genre yields a null key and is quarantined). Album pages
give one row per album and credited artist, with partial release dates repaired. Every
landed run is one increment; a run's null or conflicting keys are quarantined and the rest
is upserted. Replaying all runs in order is one aggregation, not a loop: the last run that
loaded a key decides its values.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import (
    normalize_partial_date,
    release_date_outcome,
    repair_release_date,
    strip_whitespace,
)
from landfall.functions.nested import count_elements, first_element, pluck
from landfall.operators.clean import keep_first
from landfall.operators.components import group_members
from landfall.operators.merge import quarantine, replay_upserts
from landfall.operators.sketches import approx_distinct
from landfall.session import scratch_dir
from landfall.sinks import keyed
from landfall.sources.landed import parse_album_pages, parse_searches, successful
from landfall.sources.tables import read_table

ARTIST_KEYS = list(keyed.ARTISTS.keys)
ARTIST_VALUES = keyed.ARTISTS.values
ALBUM_KEYS = list(keyed.ALBUMS.keys)
ALBUM_VALUES = keyed.ALBUMS.values


# ---------------------------------------------------------------- artists


def first_matches(searches: DataFrame) -> DataFrame:
    """The first ranked candidate of every search that returned at least one artist."""
    parsed = parse_searches(searches).filter(F.col("outcome") == "ok")
    first = first_element(F.col("items"))
    return parsed.select(
        "request_id",
        "run_id",
        "requested_at",
        first["id"].alias("artist_id"),
        first["name"].alias("name"),
        first["followers"]["total"].alias("followers_total"),
        first["popularity"].alias("popularity"),
        first["genres"].alias("genres"),
    )


def artist_rows(searches: DataFrame) -> DataFrame:
    """Increment rows per run: first match, one row per genre (none gives a null genre)."""
    fm = first_matches(searches)
    return fm.select(
        "run_id",
        F.col("artist_id").alias("id"),
        "name",
        F.explode_outer("genres").alias("genres"),
        "followers_total",
        "popularity",
    )


def artist_increments(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per run: loadable artist rows and quarantined keys (with reasons)."""
    return quarantine(artist_rows(searches), ARTIST_KEYS, ARTIST_VALUES, ["run_id"])


def failed_searches(searches: DataFrame) -> DataFrame:
    """Searches that gave no artist, with the reason."""
    return parse_searches(searches).filter(F.col("outcome") != "ok").select(
        "run_id", "request_id", "query", "status", F.col("outcome").alias("reason")
    )


def latest_run(df: DataFrame) -> int:
    """The newest ``run_id`` of a landed table (one scalar brought to the driver)."""
    return df.agg(F.max("run_id")).first()[0]


def artist_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First candidate of every successful search, followers lifted out of their object."""
    fm = first_matches(read_table(spark, tables_dir, "artist_search"))
    return fm.select(
        "request_id",
        "artist_id",
        "name",
        "followers_total",
        "popularity",
        count_elements(F.col("genres")).cast("int").alias("n_genres"),
    )


def parse_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every landed artist search and how many candidates it held."""
    parsed = parse_searches(read_table(spark, tables_dir, "artist_search"))
    n = F.when(F.col("outcome").isin("ok", "empty"), count_elements(F.col("items"))).cast("int")
    return parsed.select("request_id", "outcome", n.alias("n_items"))


def wrong_artist_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches whose first candidate, which the load takes unchecked, has another name than the one
    asked for, and the id of the first later candidate with the right name (null if none has it).

    White space at both ends and case do not count.
    """

    def plain(name: Column) -> Column:
        return F.lower(F.upper(strip_whitespace(name)))

    parsed = parse_searches(read_table(spark, tables_dir, "artist_search")).filter(F.col("outcome") == "ok")
    asked = parsed.select("request_id", "run_id", "query", "items", plain(F.col("query")).alias("asked"))
    first = first_element(F.col("items"))
    right = F.filter("items", lambda a: plain(a["name"]) == F.col("asked"))
    return asked.filter(~F.coalesce(plain(first["name"]) == F.col("asked"), F.lit(False))).select(
        "request_id", "run_id", "query", first["id"].alias("loaded_id"), first["name"].alias("loaded_name"),
        F.get(right, F.lit(0))["id"].alias("right_id"),
    )


def explode_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre (with its position) of each search's first artist; an artist
    without genres keeps one row with null position and genre."""
    fm = first_matches(read_table(spark, tables_dir, "artist_search"))
    return fm.select(
        "request_id", "artist_id", F.posexplode_outer("genres").alias("pos", "genre")
    ).select("request_id", "artist_id", F.col("pos").cast("int"), "genre")


def load_artists(
    spark: SparkSession,
    searches: DataFrame,
    target_path: str,
    run_id: int,
    staging_path: str,
    seed: DataFrame | None = None,
    quarantine_path: str | None = None,
    base: keyed.Version | None = None,
) -> dict:
    """Load one run into the keyed artists table at ``target_path``.

    Creates the table if missing, stages the run's increment, and upserts it. Quarantined
    keys and failed requests never reach the table; they are returned, and written below
    ``quarantine_path`` (``keys`` and ``requests``, by run) when it is given. ``base`` is the
    version of the table that the caller has read; what others load meanwhile is kept.
    """
    keyed.ensure_table(spark, target_path, keyed.ARTISTS, seed)
    run = searches.filter(F.col("run_id") == run_id)
    loadable, quarantined = artist_increments(run)
    increment = loadable.drop("run_id")
    keyed.stage_increment(increment, staging_path)
    staged = spark.read.schema(keyed.ARTISTS.schema).parquet(staging_path)
    keyed.merge_into(spark, target_path, keyed.ARTISTS, staged, materialized=True, base=base)
    failed = failed_searches(run)
    if quarantine_path:
        keyed.write_quarantine(quarantined, f"{quarantine_path}/keys")
        keyed.write_quarantine(failed, f"{quarantine_path}/requests")
    return {"quarantined": quarantined, "failed_requests": failed}


def artist_genre_load(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Load one landed run (default: the newest) into a copy of the artists table."""
    searches = read_table(spark, tables_dir, "artist_search")
    run = run_id if run_id is not None else latest_run(searches)
    work = scratch_dir(spark, "artist_genre_load")
    load_artists(
        spark, searches, f"{work}/catalog/artists", run, f"{work}/staging/artists_inc",
        seed=read_table(spark, tables_dir, "artists"),
        quarantine_path=f"{work}/quarantine/artists",
    )
    return keyed.read_keyed(spark, f"{work}/catalog/artists", keyed.ARTISTS)


def overlapping_run_loads(
    spark: SparkSession, tables_dir: str, run_ids: tuple[int, ...] | None = None
) -> DataFrame:
    """Load two landed runs (default: the newest two) into a copy of the artists table at the same time.

    Both loads start from the same version of the table. The one that finishes second merges its keys
    into what the first one left, so no row of either is lost; if one fails, the other's rows stay.
    """
    searches = read_table(spark, tables_dir, "artist_search")
    if run_ids is None:
        newest = searches.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2)
        run_ids = tuple(r.run_id for r in newest.collect())
    work = scratch_dir(spark, "overlapping_run_loads")
    table = f"{work}/catalog/artists"
    keyed.ensure_table(spark, table, keyed.ARTISTS, read_table(spark, tables_dir, "artists"))
    base = keyed.current_version(spark, table)

    def load(run: int) -> None:
        load_artists(
            spark, searches, table, run, f"{work}/staging/artists_inc_{run}",
            quarantine_path=f"{work}/quarantine/artists_{run}", base=base,
        )

    with ThreadPoolExecutor(max_workers=2) as writers:
        for done in [writers.submit(load, run) for run in run_ids]:
            done.result()
    return keyed.read_keyed(spark, table, keyed.ARTISTS)


def artists_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    searches = read_table(spark, tables_dir, "artist_search")
    loadable, _ = artist_increments(searches)
    return replay_upserts(
        read_table(spark, tables_dir, "artists"), loadable, ARTIST_KEYS, ARTIST_VALUES
    )


def artist_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artists table rebuilt by upserting every landed run in ``run_id`` order; the
    final table is written (partitioned by id bucket) and returned."""
    out = f"{scratch_dir(spark, 'artist_history_replay')}/artists"
    keyed.write_table(artists_after_replay(spark, tables_dir), out, keyed.ARTISTS)
    return keyed.read_keyed(spark, out, keyed.ARTISTS)


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, when runs are applied in order: keys inserted, updated, unchanged and
    quarantined, and requests that failed.

    The state a run sees for a key is the previous run that loaded it (a window over the
    key's loads, at most one row per run) or, failing that, the original table.
    """
    searches = read_table(spark, tables_dir, "artist_search")
    target = read_table(spark, tables_dir, "artists")
    loadable, quarantined = artist_increments(searches)
    w = Window.partitionBy(*ARTIST_KEYS).orderBy("run_id")
    prev = loadable.select(
        "run_id",
        *ARTIST_KEYS,
        F.struct(*ARTIST_VALUES).alias("new"),
        F.lag(F.struct(*ARTIST_VALUES)).over(w).alias("prev"),
        (F.row_number().over(w) > 1).alias("seen"),
    )
    base = target.select(*ARTIST_KEYS, F.struct(*ARTIST_VALUES).alias("base"))
    joined = prev.join(base, ARTIST_KEYS, "left")
    before = F.when(F.col("seen"), F.col("prev")).otherwise(F.col("base"))
    existed = F.col("seen") | F.col("base").isNotNull()
    kind = (
        F.when(~existed, F.lit("inserted"))
        .when(before.eqNullSafe(F.col("new")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    changes = joined.groupBy("run_id").agg(
        F.count_if(kind == "inserted").alias("inserted"),
        F.count_if(kind == "updated").alias("updated"),
        F.count_if(kind == "unchanged").alias("unchanged"),
    )
    q = quarantined.groupBy("run_id").agg(
        F.countDistinct(F.struct(*ARTIST_KEYS)).alias("quarantined")
    )
    failed = (
        parse_searches(searches)
        .groupBy("run_id")
        .agg(F.count_if(F.col("outcome") != "ok").alias("failed_requests"))
    )
    return (
        failed.join(changes, "run_id", "left")
        .join(q, "run_id", "left")
        .select(
            "run_id",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ["inserted", "updated", "unchanged", "quarantined", "failed_requests"]
            ],
        )
    )


def artists_stale_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows still stored for an artist whose latest loaded increment no longer
    lists that genre (upserts never delete)."""
    searches = read_table(spark, tables_dir, "artist_search")
    loadable, _ = artist_increments(searches)
    final = artists_after_replay(spark, tables_dir)
    last_run = loadable.groupBy("id").agg(F.max("run_id").alias("run_id"))
    current = loadable.join(last_run, ["id", "run_id"], "left_semi").select("id", "genres")
    return (
        final.join(last_run.select("id"), "id", "left_semi")
        .join(current, ["id", "genres"], "left_anti")
        .select("id", "genres", "followers_total")
    )


def approx_distinct_artists_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct artists per genre among successful searches' first
    candidates (exact for small counts)."""
    fm = first_matches(read_table(spark, tables_dir, "artist_search"))
    genres = fm.select("artist_id", F.explode("genres").alias("genre")).filter(
        F.col("genre").isNotNull()
    )
    return genres.groupBy("genre").agg(approx_distinct("artist_id").alias("artists"))


# ---------------------------------------------------------------- albums


def album_items(pages: DataFrame) -> DataFrame:
    """One row per album item of every successful page, with its position."""
    ok = successful(parse_album_pages(pages))
    return ok.select(
        "request_id", "run_id", "artist_id", "page",
        F.posexplode("items").alias("item_pos", "item"),
    )


def album_rows(pages: DataFrame, max_pages: int = 1) -> DataFrame:
    """Increment rows per run: one per album and credited artist (none gives a null
    artist), release dates repaired."""
    items = album_items(pages.filter(F.col("page") < max_pages))
    item = F.col("item")
    return items.select(
        "run_id",
        item["id"].alias("id"),
        item["name"].alias("name"),
        item["total_tracks"].alias("total_tracks"),
        repair_release_date(item["release_date"]).alias("release_date"),
        F.explode_outer(item["artists"]["id"]).alias("artist_id"),
    )


def album_increments(pages: DataFrame, max_pages: int = 1) -> tuple[DataFrame, DataFrame]:
    return quarantine(album_rows(pages, max_pages), ALBUM_KEYS, ALBUM_VALUES, ["run_id"])


def failed_pages(pages: DataFrame, max_pages: int = 1) -> DataFrame:
    """Requests of the pages a load uses that brought no readable page, with the reason."""
    used = parse_album_pages(pages.filter(F.col("page") < max_pages))
    return used.filter((F.col("status") != 200) | ~F.col("parsed")).select(
        "run_id", "request_id", "artist_id", "page", "status", F.col("outcome").alias("reason")
    )


def unnest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per album item of every successful page, fields projected."""
    items = album_items(read_table(spark, tables_dir, "album_pages"))
    item = F.col("item")
    return items.select(
        "request_id",
        F.col("item_pos").cast("int"),
        item["id"].alias("album_id"),
        item["name"].alias("name"),
        item["total_tracks"].alias("total_tracks"),
        item["release_date"].alias("release_date_raw"),
        F.when(item["artists"].isNotNull(), F.size(item["artists"])).cast("int").alias("n_artists"),
    )


def normalize_partial_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw release date text, its padded form and the repaired date."""
    items = album_items(read_table(spark, tables_dir, "album_pages"))
    raw = items.select(F.col("item")["release_date"].alias("raw")).filter(
        F.col("raw").isNotNull()
    ).distinct()
    return raw.select(
        "raw",
        normalize_partial_date("raw").alias("normalized"),
        repair_release_date("raw").alias("release_date"),
    )


def release_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album items per release-date repair outcome."""
    items = album_items(read_table(spark, tables_dir, "album_pages"))
    return items.groupBy(
        release_date_outcome(F.col("item")["release_date"]).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("items"))


def album_collaborators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids credited on albums that were never searched for or loaded as artists."""
    items = album_items(read_table(spark, tables_dir, "album_pages"))
    credited = items.select(
        F.col("item")["id"].alias("album_id"),
        F.explode(F.col("item")["artists"]["id"]).alias("artist_id"),
    ).filter(F.col("artist_id").isNotNull())
    per_artist = credited.groupBy("artist_id").agg(F.countDistinct("album_id").alias("albums"))
    searched = successful(parse_searches(read_table(spark, tables_dir, "artist_search"))).select(
        F.explode(pluck(F.col("items"), "id")).alias("artist_id")
    )
    known = (
        read_table(spark, tables_dir, "artists").select(F.col("id").alias("artist_id"))
        .unionByName(searched)
        .filter(F.col("artist_id").isNotNull())
        .distinct()
    )
    return per_artist.join(known, "artist_id", "left_anti")


def load_albums(
    spark: SparkSession,
    pages: DataFrame,
    target_path: str,
    run_id: int,
    staging_path: str,
    max_pages: int = 1,
    seed: DataFrame | None = None,
    quarantine_path: str | None = None,
) -> dict:
    """Load one run of album pages into the keyed albums table at ``target_path``.

    Quarantined keys and failed requests are returned, and written below
    ``quarantine_path`` by run when it is given."""
    keyed.ensure_table(spark, target_path, keyed.ALBUMS, seed)
    run = pages.filter(F.col("run_id") == run_id)
    loadable, quarantined = album_increments(run, max_pages)
    keyed.stage_increment(loadable.drop("run_id"), staging_path)
    staged = spark.read.schema(keyed.ALBUMS.schema).parquet(staging_path)
    keyed.merge_into(spark, target_path, keyed.ALBUMS, staged, materialized=True)
    failed = failed_pages(run, max_pages)
    if quarantine_path:
        keyed.write_quarantine(quarantined, f"{quarantine_path}/keys")
        keyed.write_quarantine(failed, f"{quarantine_path}/requests")
    return {"quarantined": quarantined, "failed_requests": failed}


def album_artist_load(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, max_pages: int = 1
) -> DataFrame:
    """Load one landed album run (default: the newest) into a copy of the albums table."""
    pages = read_table(spark, tables_dir, "album_pages")
    run = run_id if run_id is not None else latest_run(pages)
    work = scratch_dir(spark, "album_artist_load")
    load_albums(
        spark, pages, f"{work}/catalog/albums", run, f"{work}/staging/albums_inc", max_pages,
        seed=read_table(spark, tables_dir, "albums"),
        quarantine_path=f"{work}/quarantine/albums",
    )
    return keyed.read_keyed(spark, f"{work}/catalog/albums", keyed.ALBUMS)


def albums_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    loadable, _ = album_increments(read_table(spark, tables_dir, "album_pages"))
    return replay_upserts(
        read_table(spark, tables_dir, "albums"), loadable, ALBUM_KEYS, ALBUM_VALUES
    )


def album_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The albums table rebuilt by upserting every landed album run in order."""
    out = f"{scratch_dir(spark, 'album_history_replay')}/albums"
    keyed.write_table(albums_after_replay(spark, tables_dir), out, keyed.ALBUMS)
    return keyed.read_keyed(spark, out, keyed.ALBUMS)




def artist_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the artist keys its load sets aside: a null part (an artist without genres)
    or two different rows for one key; with the number of distinct rows behind the key."""
    _, quarantined = artist_increments(read_table(spark, tables_dir, "artist_search"))
    return quarantined.select("run_id", "id", "genres", "reason", "versions")


def album_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the album keys its load sets aside (first pages only), with the reason."""
    _, quarantined = album_increments(read_table(spark, tables_dir, "album_pages"))
    return quarantined.select("run_id", "id", "artist_id", "reason", "versions")


def artist_follower_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist and run: followers and popularity of the artist as first match (the
    run's newest search wins when it was searched several times), and the change since the
    artist's previous run.

    Each artist is first reduced to one row per run (a top-1 window limited per key before
    the shuffle), so the change window holds at most one row per run for any artist.
    """
    fm = first_matches(read_table(spark, tables_dir, "artist_search")).filter(F.col("artist_id").isNotNull())
    per_run = keep_first(
        fm.select("artist_id", "run_id", "requested_at", "request_id", "followers_total", "popularity"),
        ["artist_id", "run_id"],
        [F.col("requested_at").desc(), F.col("request_id").desc()],
        [],  # request ids are unique
    )
    w = Window.partitionBy("artist_id").orderBy("run_id")
    return per_run.select(
        "artist_id",
        "run_id",
        "followers_total",
        "popularity",
        (F.col("followers_total") - F.lag("followers_total").over(w)).alias("followers_change"),
        (F.col("popularity") - F.lag("popularity").over(w)).alias("popularity_change"),
    )


def artist_genre_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each artist carried each genre, as unbroken spans of the runs that found the artist."""
    found = (
        first_matches(read_table(spark, tables_dir, "artist_search"))
        .filter(F.col("artist_id").isNotNull())
        .select("artist_id", "run_id", F.explode_outer("genres").alias("genre"))
        .distinct()
    )
    of_artist = Window.partitionBy("artist_id")
    numbered = found.select(
        "*",
        F.dense_rank().over(of_artist.orderBy("run_id")).alias("nth_run"),
        F.max("run_id").over(of_artist).alias("newest_run"),
    ).filter(F.col("genre").isNotNull())
    # Within a span, the artist's run number and the genre's own count rise together.
    nth_with_genre = F.row_number().over(Window.partitionBy("artist_id", "genre").orderBy("run_id"))
    return (
        numbered.withColumn("span", F.col("nth_run") - nth_with_genre)
        .groupBy("artist_id", "genre", "span", "newest_run")
        .agg(
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            F.count(F.lit(1)).alias("runs"),
        )
        .select(
            "artist_id", "genre", "first_run", "last_run", "runs",
            (F.col("newest_run") > F.col("last_run")).alias("ended"),
        )
    )


def collaboration_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists that shared albums connect, directly or over any chain of collaborators: the smallest
    artist id of each one's group and the group's size."""
    credits = albums_after_replay(spark, tables_dir).select("id", "artist_id").checkpoint()
    grouped = group_members(credits, "artist_id", "id").withColumnRenamed("root", "group_id")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("artist_id", "group_id", "group_size")


def artist_discography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per artist after all landed runs: genres, albums, tracks, release span and
    collaborators.

    An artist with one album has its other credited artists as collaborators, a plain count. Only
    artists with several albums need their albums joined to the credits to count each one once.
    """
    credits = albums_after_replay(spark, tables_dir).checkpoint()
    per_artist = credits.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("albums"),
        F.sum("total_tracks").alias("tracks"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("latest_release"),
        F.min("id").alias("only_album"),
    )
    credited = credits.groupBy(F.col("id").alias("only_album")).agg((F.count(F.lit(1)) - 1).alias("others"))
    several = credits.join(per_artist.filter(F.col("albums") > 1).select("artist_id"), "artist_id", "left_semi")
    shared = (
        several.select("id", "artist_id")
        .join(credits.select("id", F.col("artist_id").alias("other")), "id")
        .filter(F.col("artist_id") != F.col("other"))
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    collaborators = F.when(F.col("albums") == 1, F.col("others")).otherwise(F.col("shared"))
    genres = artists_after_replay(spark, tables_dir).groupBy(F.col("id").alias("artist_id")).agg(
        F.count(F.lit(1)).alias("genres")
    )
    joined = (
        genres.join(per_artist, "artist_id", "left").join(credited, "only_album", "left").join(shared, "artist_id", "left")
    )
    return joined.select(
        "artist_id",
        "genres",
        F.coalesce("albums", F.lit(0)).alias("albums"),
        F.coalesce("tracks", F.lit(0)).alias("tracks"),
        "first_release",
        "latest_release",
        F.coalesce(collaborators, F.lit(0)).alias("collaborators"),
    )
