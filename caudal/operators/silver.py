"""Silver: cleaned feeds, the unified production table and its variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.feeds import DIMENSIONS, FEEDS, GRAIN, UNIFIED_COLUMNS, UNIFIED_MEASURES, Feed
from caudal.functions import normalize_name


def _zero():
    return F.lit(0).cast("decimal(28,9)")


def silver_feed(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Grain and measures only, NULL measures as 0; no filter, no deduplication."""
    return bronze.select(*GRAIN, *[F.coalesce(F.col(m), _zero()).alias(m)
                                   for m in (feed.primary, *feed.secondary)])


def derive_totals(df: DataFrame) -> DataFrame:
    """Liquids total = oil + condensate, gas total = gas + nitrogen; NULL terms as 0."""
    def plus(a: str, b: str):
        return F.coalesce(F.col(a), _zero()) + F.coalesce(F.col(b), _zero())
    return df.withColumns({
        "produccion_liquidos_total_mbd": plus("petroleo_mbd", "condensado_mbd"),
        "produccion_gas_total_mmpcd": plus("gas_natural_sin_nitrogeno_mmpcd", "nitrogeno_mmpcd"),
    })


def _complete_keys(keys: list[str]) -> F.Column:
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return ok


def _merge(oil: DataFrame, gas: DataFrame, keys: list[str]) -> DataFrame:
    joined = oil.hint("merge").join(gas.hint("merge"), keys, "full")
    return derive_totals(joined).select(*UNIFIED_COLUMNS)


YEAR = "_year"


def by_year(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows dealt to tasks by year and by `keys` but the field; the year is added as `_year`.

    Groupings with `_year` and these keys need no further shuffle. A field's rows of one year
    stay side by side, so the shuffle takes about half the room of one by every key.
    """
    return df.withColumn(YEAR, F.trunc("fecha", "year")).repartition(
        YEAR, *[k for k in keys if k not in ("fecha", "campo")])


def _merge_in_years(oil: DataFrame, gas: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of `_merge`, with all rows of a year, basin, location and operator in one task.

    Every row gets the list of its key's gas rows. An oil row pairs with each of them, and gas
    rows without an oil row stay, so a key must not have more rows than a task can hold. A row
    with a NULL key part is a group of its own. Rows come sorted by field, operator and date.
    """
    rows = None
    for side, df in (("_oil", oil), ("_gas", gas)):
        part = df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(side))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    alone = F.when(~_complete_keys(keys), F.monotonically_increasing_id())
    same_key = Window.partitionBy(*sorted(keys, key=["campo", "operador", "fecha", *keys].index), YEAR, "_alone")
    known = by_year(rows.withColumn("_alone", alone), keys).select(
        *keys, "_oil", "_gas", F.count("_oil").over(same_key).alias("_n"), F.collect_list("_gas").over(same_key).alias("_all"))
    partners = F.when(F.col("_oil").isNotNull(), F.col("_all")).otherwise(F.array("_gas"))
    pairs = known.where("_oil is not null or _n = 0").select(*keys, "_oil", F.explode_outer(partners).alias("_gas"))
    return derive_totals(pairs.select(*keys, "_oil.*", "_gas.*")).select(*UNIFIED_COLUMNS)


def hot_keys(oil: DataFrame, gas: DataFrame, keys: list[str], min_rows: int,
             expected_sample_rows: int = 100) -> DataFrame:
    """Complete keys with at least `min_rows` rows on either side, with both exact counts.

    Candidates come from a sample of about `expected_sample_rows` rows per
    hot key (a fraction of min_rows), so finding none costs one sampled scan
    and no shuffle of the key space. Candidates are then counted exactly
    on both sides through a broadcast semi-join. There are at most
    (oil rows + gas rows) / min_rows hot keys. Which keys are treated as hot
    only changes how the merge is planned, never its rows.
    """
    fraction = min(1.0, expected_sample_rows / float(min_rows))
    # a key with min_rows rows is expected about expected_sample_rows times in the sample
    floor = min_rows if fraction >= 1.0 else max(1, expected_sample_rows // 2)

    def sampled(df: DataFrame) -> DataFrame:
        part = df.where(_complete_keys(keys)).select(*keys)
        return part if fraction >= 1.0 else part.sample(fraction=fraction, seed=29)

    candidates = (sampled(oil).unionByName(sampled(gas)).groupBy(*keys).agg(F.count("*").alias("n"))
                  .where(F.col("n") >= floor).select(*keys))
    candidates = F.broadcast(candidates)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.join(candidates, keys, "left_semi").groupBy(*keys).agg(F.count("*").alias(name))
    both = counts(oil, "n_oil").join(counts(gas, "n_gas"), keys, "full")
    return (both.where((F.coalesce("n_oil", F.lit(0)) >= min_rows)
                       | (F.coalesce("n_gas", F.lit(0)) >= min_rows))
            .select(*keys, F.coalesce("n_oil", F.lit(0)).alias("n_oil"),
                    F.coalesce("n_gas", F.lit(0)).alias("n_gas")))


def unify_feeds(oil: DataFrame, gas: DataFrame, keys: list[str] = GRAIN,
                hot_key_rows: int | None = None) -> DataFrame:
    """Full outer merge of oil and gas silver on `keys` with plain equality.

    Equal keys pair every oil row with every gas row; a NULL key never
    matches; the grain comes from whichever side is present. Both inputs
    are fact tables, so the join is pinned to sort-merge: each side is
    shuffled once by the keys and nothing is broadcast on a file-size guess.

    With `hot_key_rows`, the rows are merged within years, which shuffles less
    and leaves the rows of one summary figure together. Keys holding at least
    that many rows on one side are taken out of that merge, which gathers a
    key's rows in one task. Each such key gets a grid with one row per
    `hot_key_rows` oil rows and one column per `hot_key_rows` gas rows. An
    oil row belongs to one grid row and is copied to all its columns, a gas
    row the other way round: every pair meets in exactly one cell, and a cell
    holds about `hot_key_rows` rows a side however heavy either side is. Hot
    keys found on one side only pass through unmatched. Both inputs should be
    stored tables: they are read more than once and must not change between reads.
    """
    if hot_key_rows is None:
        return _merge(oil, gas, keys)
    from caudal.session import shared_root
    shared_root(oil.sparkSession)  # checkpoint folder for the hot-key list
    hot_list = hot_keys(oil, gas, keys, hot_key_rows).checkpoint()
    if hot_list.limit(1).count() == 0:
        return _merge_in_years(oil, gas, keys)
    hot = F.broadcast(hot_list)
    oil_cols, gas_cols = ([c for c in df.columns if c not in keys] for df in (oil, gas))
    parts = {side: F.ceil(F.col(side) / hot_key_rows).cast("int") for side in ("n_oil", "n_gas")}

    def cells(df: DataFrame, cols: list[str], own: str, other: str, seed: int) -> DataFrame:
        """Each hot row with its own random part of the grid and every part of the other side."""
        both = df.join(hot, keys, "inner").where((F.col("n_oil") > 0) & (F.col("n_gas") > 0))
        return (both.withColumn(f"_{own}", F.floor(F.rand(seed) * parts[own]).cast("int"))
                .withColumn(f"_{other}", F.explode(F.sequence(F.lit(0), parts[other] - 1)))
                .select(*keys, "_n_oil", "_n_gas", *cols))

    def lone(df: DataFrame, other: str) -> DataFrame:
        rows = df.join(hot.where(F.col(other) == 0), keys, "left_semi")
        return rows.withColumns({c: F.lit(None).cast("decimal(28,9)") for c in (*oil_cols, *gas_cols) if c not in df.columns})

    pairs = cells(oil, oil_cols, "n_oil", "n_gas", 17).join(
        cells(gas, gas_cols, "n_gas", "n_oil", 19), [*keys, "_n_oil", "_n_gas"], "inner").drop("_n_oil", "_n_gas")
    hot_rows = pairs.unionByName(lone(oil, "n_gas")).unionByName(lone(gas, "n_oil"))
    return (_merge_in_years(oil.join(hot, keys, "left_anti"), gas.join(hot, keys, "left_anti"), keys)
            .unionByName(derive_totals(hot_rows).select(*UNIFIED_COLUMNS)))


def unified_sums(oil: DataFrame, gas: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """One row per key with the sums of the unified rows that `unify_feeds` would give.

    Each feed is summed per key before the merge; as every oil row of a key pairs with
    every gas row, a sum counts once per row of the other side (once if there is none).
    So repeated keys make no pairs, and a hot key is combined before the shuffle. Rows
    with a NULL key part never match. Sums may have 28 digits before the point and
    counts 9 digits; larger ones raise an error.
    """
    def summed(df: DataFrame, n: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").cast("decimal(9,0)").alias(n), *[
            F.sum(c).cast("decimal(37,9)").alias(c) for c in df.columns if c not in keys])

    def times(x: F.Column, n: F.Column) -> F.Column:
        # whole and fractional part apart, as their product's type would drop decimals
        part = x % F.lit(1).cast("decimal(1,0)")
        whole = ((x - part).cast("decimal(28,0)") * n).cast("decimal(28,0)")
        return F.when(n > 1, (whole + part * n).cast("decimal(37,9)")).otherwise(x)

    pairs = summed(oil, "_oil").hint("merge").join(summed(gas, "_gas").hint("merge"), keys, "full")
    other = {c: "_gas" if c in oil.columns else "_oil" for c in UNIFIED_MEASURES}
    weighted = pairs.withColumns({c: times(F.col(c), F.col(n)) for c, n in other.items()})
    return derive_totals(weighted).select(*UNIFIED_COLUMNS)


def normalize_keys(df: DataFrame) -> DataFrame:
    """Replace basin, location, field and operator by their normalised names."""
    return df.withColumns({c: normalize_name(c) for c in DIMENSIONS})


def latest_delivery(bronze: DataFrame, feed: Feed) -> DataFrame:
    """One row per grain: the newest file, then the greatest file name, then the
    greatest measures in column order (NULL lowest).

    A struct maximum is a partial aggregate, so even a grain repeated across
    a third of all rows is reduced map-side before the shuffle.
    """
    measures = [feed.primary, *feed.secondary]
    best = F.max(F.struct("file_modified_at", "source_filename", *measures)).alias("best")
    return (bronze.groupBy(*GRAIN).agg(best)
            .select(*GRAIN, *[F.col(f"best.{m}").alias(m) for m in measures],
                    F.col("best.source_filename").alias("source_filename"),
                    F.col("best.file_modified_at").alias("file_modified_at")))


MONTH = "_month"
# The grain and its month, in the order that tells rows apart soonest when they are sorted.
MONTH_GRAIN = ["fecha", "campo", "operador", "cuenca", "ubicacion", MONTH]


def by_month(df: DataFrame) -> DataFrame:
    """Rows dealt to tasks by the calendar month of `fecha`, which is added as `_month`.

    Groupings and windows with `_month` among their keys need no further shuffle. Neighbouring
    rows stay together, so the shuffle takes less room than one by the whole grain.
    """
    return df.withColumn(MONTH, F.trunc("fecha", "month")).repartition(MONTH)


def latest_unified(oil: DataFrame, gas: DataFrame) -> DataFrame:
    """The unified table of the newest delivery of each grain, from bronze rows of both feeds.

    The rows are those of `latest_delivery`, `silver_feed` and `unify_feeds` one after another. As
    each feed keeps one row per grain, the grouping that finds it also merges the feeds: every
    row is shuffled once. A grain with a NULL part never matches, so it is grouped per feed.
    """
    rows = None
    for feed, df in zip(FEEDS.values(), (oil, gas)):
        newest = F.struct("file_modified_at", "source_filename", feed.primary, *feed.secondary)
        part = df.select(*GRAIN, newest.alias(feed.domain))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    alone = F.when(~_complete_keys(GRAIN), F.col("oil").isNull()).alias("_alone")
    merged = by_month(rows).groupBy(*MONTH_GRAIN, alone).agg(*[F.max(d).alias(d) for d in FEEDS])
    measures = [F.when(F.col(f.domain).isNotNull(), F.coalesce(F.col(f"{f.domain}.{m}"), _zero())).alias(m)
                for f in FEEDS.values() for m in f.measures]
    return derive_totals(merged.select(*GRAIN, *measures)).select(*UNIFIED_COLUMNS)


def conform_to_catalog(unified: DataFrame, catalog_fields: DataFrame) -> DataFrame:
    """Flag each unified row whose `campo` is exactly a catalog field.

    `catalog_fields` holds distinct non-NULL catalog `campo` values, so rows
    are never multiplied by repeated catalog rows.
    """
    known = catalog_fields.select(F.col("campo").alias("_known"), F.lit(True).alias("in_catalog"))
    joined = unified.join(known, unified["campo"] == known["_known"], "left")
    return joined.select(*UNIFIED_COLUMNS,
                         F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"))


def catalog_fields(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL field names of the catalog."""
    return catalog.where(F.col("campo").isNotNull()).select("campo").distinct()


def unambiguous_locations(catalog: DataFrame) -> DataFrame:
    """Catalog fields whose rows all carry one (cuenca, ubicacion), with that pair."""
    loc = F.struct("cuenca", "ubicacion")
    return (catalog.where(F.col("campo").isNotNull())
            .groupBy("campo").agg(F.min(loc).alias("lo"), F.max(loc).alias("hi"))
            .where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("campo", F.col("lo.cuenca").alias("cat_cuenca"),
                    F.col("lo.ubicacion").alias("cat_ubicacion")))


def enrich_from_catalog(unified: DataFrame, locations: DataFrame) -> DataFrame:
    """Fill a NULL basin or location from an unambiguous catalog field."""
    joined = unified.join(locations, "campo", "left")
    return joined.withColumns({
        "cuenca": F.coalesce(F.col("cuenca"), F.col("cat_cuenca")),
        "ubicacion": F.coalesce(F.col("ubicacion"), F.col("cat_ubicacion")),
    }).select(*UNIFIED_COLUMNS)


def drop_recent_zeros(unified: DataFrame, cutoff: date = date(1975, 1, 1)) -> DataFrame:
    """Drop rows on or after `cutoff` whose five measures are all NULL or exactly 0."""
    all_zero = F.lit(True)
    for m in UNIFIED_MEASURES:
        all_zero = all_zero & (F.col(m).isNull() | (F.col(m) == 0))
    return unified.where(~((F.col("fecha") >= F.lit(cutoff)) & all_zero))
