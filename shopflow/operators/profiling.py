"""Profiling and exploration tables: sizes, null rates, duplicates, distributions, text and images.

Each operator returns the table behind a chart. Per-column statistics are one
aggregate per table; distributions use exact distributed quantiles and
equal-width bins; text statistics tokenize with built-in regular expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.numeric import bin_edges, round_half_even, safe_ratio
from shopflow.operators.ordering import exact_quantiles

NULL_LINE_PCT = 5.0
# Words dropped before counting review vocabulary.
STOP_WORDS = ["a", "an", "the", "and", "or", "but", "it", "this", "that", "is", "was", "of", "to", "in", "for",
              "on", "with", "very", "quite", "rather", "amp", "lt"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def simple_type(dtype: T.DataType) -> str:
    """Spark type name in simple form; zone-less timestamps report as ``timestamp``."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and stored column count per table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ])


def _short_form(df: DataFrame, column: str) -> Column:
    """The column, with texts and bytes over 16 bytes as their 128-bit digest."""
    value = F.col(column)
    if not isinstance(df.schema[column].dataType, (T.StringType, T.BinaryType)):
        return value
    data = value.cast("binary")
    return F.when(F.octet_length(data) > 16, F.unhex(F.md5(data))).otherwise(data)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: simple type, null percent (1 place) and exact distinct non-null values.

    Long texts and images are counted by digest, so that only short values are shuffled.
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs += [F.count_if(F.col(c).isNotNull()).alias(f"n{i}"), F.countDistinct(_short_form(df, c)).alias(f"d{i}")]
        wide = df.agg(*aggs)
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(simple_type(df.schema[c].dataType)).alias("data_type"),
                     F.col(f"n{i}").alias("filled"), F.col(f"d{i}").alias("distinct_values"))
            for i, c in enumerate(df.columns)
        ])
        long = wide.select("_rows", F.inline(cells))
        pct = safe_ratio(100 * (F.col("_rows") - F.col("filled")), F.col("_rows"), 0.0)
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "data_type",
            round_half_even(pct, 1).alias("null_pct"), F.col("distinct_values").cast("long"),
        ))
    return _union(frames)


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long (column_name, nulls, rows) for the given columns of one table."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"z{i}")
                                                       for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("nulls"))
                      for i, c in enumerate(columns)])
    return wide.select(F.col("_rows").alias("rows"), F.inline(cells))


def stacked_null_rates(tables: dict[str, DataFrame], k: int = 15) -> DataFrame:
    """Tables stacked by column name (absent columns null): the k highest non-zero null rates."""
    all_cols = sorted({c for df in tables.values() for c in df.columns})
    parts = []
    for df in tables.values():
        present = [c for c in all_cols if c in df.columns]
        counts = _null_counts(df, present)
        missing = [c for c in all_cols if c not in df.columns]
        if missing:
            rows = df.agg(F.count(F.lit(1)).alias("rows"))
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("nulls")) for c in missing])
            counts = counts.unionByName(rows.select("rows", F.inline(cells)))
        parts.append(counts)
    per_table = _union(parts)
    total_rows = F.sum("rows")
    rates = per_table.groupBy("column_name").agg((F.sum("nulls") / total_rows).alias("null_rate"))
    order = [F.col("null_rate").desc(), F.col("column_name").asc()]
    top = rates.filter(F.col("null_rate") > 0).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "column_name", "null_rate")


def null_findings(tables: dict[str, DataFrame], line_pct: float = NULL_LINE_PCT) -> DataFrame:
    """Non-zero null percentages (2 places) per table column, lineage skipped, against a line."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if not c.startswith("_")]
        counts = _null_counts(df, cols)
        pct = round_half_even(safe_ratio(100 * F.col("nulls"), F.col("rows"), 0.0), 2)
        frames.append(counts.select(F.concat(F.lit(name + "."), F.col("column_name")).alias("table_column"),
                                    pct.alias("null_pct")))
    out = _union(frames).filter(F.col("null_pct") > 0)
    return out.withColumn("above_line", F.col("null_pct") > F.lit(line_pct))


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows beyond the first per key; a null key counts as one value."""
    frames = []
    for name, (df, key) in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.countDistinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("distinct_keys"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), F.col("rows").cast("long"),
            F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
        )
        frames.append(agg.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_keys")))
    return _union(frames)


def histogram(values: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width bins per measure over non-null values, empty bins included.

    ``values`` is a long (measure, value) table; ``bins`` gives each measure's
    bin count. Each bin holds its left edge, the last also its right edge.
    """
    vals = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    spec = values.sparkSession.createDataFrame(list(bins.items()), "measure string, k int")
    stats = vals.groupBy("measure").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    start, stop = bin_edges(F.col("mn"), F.col("mx"))
    edges = stats.join(spec, "measure").select("measure", "k", start.alias("lo"), stop.alias("hi"))
    # one row per measure: a bounded broadcast
    binned = vals.join(F.broadcast(edges), "measure").withColumn(
        "bin",
        F.least(F.floor((F.col("value") - F.col("lo")) * F.col("k") / (F.col("hi") - F.col("lo"))).cast("int") + 1,
                F.col("k")),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select("measure", "k", "lo", "hi", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == F.col("k"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def value_counts(columns: dict[str, DataFrame]) -> DataFrame:
    """Per named column (a one-column frame each): count and share of every non-null value."""
    frames = []
    for name, df in columns.items():
        c = df.columns[0]
        counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("count")
        )
        frames.append(counts.select(F.lit(name).alias("column_name"), "value", "count"))
    counts = _union(frames)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    # one row per profiled column
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", F.col("count").cast("long"), (F.col("count") / F.col("_total")).alias("share")
    )


def box_stats(values: DataFrame, col: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers at data values, and the outlier count."""
    spark = values.sparkSession
    vals = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = exact_quantiles(vals.withColumn("g", F.lit(0)), "g", "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    schema = ("n bigint, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, "
              "outliers bigint")
    if q is None:
        return spark.createDataFrame([(None,) * 7], schema)
    q1, med, q3 = q["q1"], q["median"], q["q3"]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    # values below the lower whisker are exactly those below the lower fence (and above likewise)
    w = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lw"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("uw"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    ).first()
    return spark.createDataFrame([(w["n"], q1, med, q3, w["lw"], w["uw"], w["outliers"])], schema)


def describe(df: DataFrame, columns: list[str], places: int = 2) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max per column (2 places)."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "feature", "value")
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "feature", "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})

    def r(c: str):
        return round_half_even(F.col(c), places).alias(c)

    return stats.join(quart, "feature", "left").select(
        "feature", F.col("count").cast("long"), F.col("null_count").cast("long"),
        r("mean"), round_half_even(F.when(F.col("count") >= 2, F.col("std")), places).alias("std"),
        r("min"), r("q25"), r("q50"), r("q75"), r("max"),
    )


def segment_order_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean amount and order count per segment over current orders of every status."""
    per_customer = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("amount"), F.count("total_amount").alias("priced"),
        F.count(F.lit(1)).alias("orders"),
    )
    joined = per_customer.join(customers.select("customer_id", "segment"), "customer_id", "inner")
    return joined.filter(F.col("segment").isNotNull()).groupBy("segment").agg(
        safe_ratio(F.sum("amount"), F.sum("priced")).alias("avg_amount"),
        F.sum("orders").cast("long").alias("order_count"),
    )


def top_return_categories(returns: DataFrame, pairs: DataFrame, k: int = 8) -> DataFrame:
    """The k categories with the most return rows (each return counted in every category of its order)."""
    counts = returns.select("order_id").join(pairs, "order_id", "inner").groupBy("category_name").agg(
        F.count(F.lit(1)).alias("return_rows")
    )
    order = [F.col("return_rows").desc(), F.col("category_name").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category_name",
                      F.col("return_rows").cast("long"))


def repeat_correlation(orders: DataFrame) -> DataFrame:
    """Pearson correlation of order amount with 'the customer has more than one order'.

    Built from per-customer sufficient statistics, so no order row is joined
    back to its customer and a very active customer never lands in one task.
    """
    per_customer = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("total_amount").alias("n"),
        F.sum("total_amount").alias("sx"),
        F.sum(F.col("total_amount") * F.col("total_amount")).alias("sxx"),
        F.min("total_amount").alias("least"),
        F.max("total_amount").alias("most"),
    )
    y = (F.col("n_orders") > 1).cast("double")
    s = per_customer.agg(
        F.sum("n").alias("n"),
        F.sum("sx").alias("sx"),
        F.sum("sxx").alias("sxx"),
        F.sum(y * F.col("n")).alias("sy"),
        F.sum(y * F.col("sx")).alias("sxy"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("sy") - F.col("sy") * F.col("sy") / n
    # Rounding can leave equal amounts a tiny variance, so their range decides.
    ok = (n >= 2) & (F.col("least") < F.col("most")) & (vx > 0) & (vy > 0)
    return s.select(
        F.coalesce(n, F.lit(0)).cast("long").alias("orders"),
        F.when(ok, cov / F.sqrt(vx * vy)).alias("correlation"),
    )


def promo_comparison(orders: DataFrame) -> DataFrame:
    """Order count, mean and total amount with and without a promotion."""
    return orders.groupBy(F.col("promo_id").isNotNull().alias("has_promo")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("total_amount").alias("mean_amount"),
        F.sum("total_amount").alias("total_amount"),
    )


def script_language(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Reviews per script guess: Hindi (Devanagari), else French/Latin (Latin-1 letters), else English."""
    t = F.col(text_col)
    label = (
        F.when(t.rlike("[\\x{0900}-\\x{097F}]"), "Hindi")
        .when(t.rlike("[\\x{0080}-\\x{00FF}]"), "French/Latin")
        .otherwise("English")
    )
    return reviews.groupBy(label.alias("language")).agg(F.count(F.lit(1)).alias("reviews"))


def review_words(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per counted word of every review text (whole texts, no prefix)."""
    t = F.regexp_replace(F.col(text_col), "[\\x{10000}-\\x{10FFFF}]", "")
    t = F.lower(F.regexp_replace(t, "[^\\p{L}\\p{M}\\p{N}_]", " "))
    words = reviews.select(F.explode(F.split(t, "\\s+")).alias("word"))
    return words.filter((F.col("word") != "") & ~F.col("word").rlike("^\\p{N}+$") & ~F.col("word").isin(STOP_WORDS))


def word_frequencies(reviews: DataFrame, k: int = 80, text_col: str = "text") -> DataFrame:
    """The k most frequent review words (ties by word), ranked."""
    counts = review_words(reviews, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word",
                      F.col("count").cast("long"))


def image_summary(meta: DataFrame) -> DataFrame:
    """Valid and corrupt image counts, corrupt percent, truncated count and valid size ranges."""
    ok = ~F.col("is_corrupt")
    agg = meta.agg(
        F.count_if(ok).alias("valid_count"),
        F.count_if(F.col("is_corrupt")).alias("corrupt_count"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(ok & F.col("is_truncated")).alias("truncated_count"),
        F.min(F.when(ok, F.col("width"))).alias("min_width"),
        F.max(F.when(ok, F.col("width"))).alias("max_width"),
        F.avg(F.when(ok, F.col("width"))).alias("mean_width"),
        F.min(F.when(ok, F.col("height"))).alias("min_height"),
        F.max(F.when(ok, F.col("height"))).alias("max_height"),
        F.avg(F.when(ok, F.col("height"))).alias("mean_height"),
    )
    return agg.select(
        F.col("valid_count").cast("long"), F.col("corrupt_count").cast("long"),
        round_half_even(safe_ratio(100 * F.col("corrupt_count"), F.col("_n"), 0.0), 1).alias("corrupt_pct"),
        F.col("truncated_count").cast("long"),
        F.col("min_width").cast("int"), F.col("max_width").cast("int"), "mean_width",
        F.col("min_height").cast("int"), F.col("max_height").cast("int"), "mean_height",
    )
