"""Search reports: result counts per search, popular and fruitless terms,
approximate heavy hitters and daily searchers.

Counting how many catalog titles contain each query is a substring join.
It is answered with a character n-gram index instead of pairing every query
with every title:

* a query of at most ``GRAM`` characters is itself a gram, so its count is
  the number of titles holding that gram;
* a longer query is checked only against the titles that hold its rarest
  gram, then verified with ``contains``.

The index, the gram frequencies and the candidate checks are ordinary
joins and aggregations, and every distinct query text is counted once no
matter how often it was typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.functions.text import search_term

GRAM = 3

LOG_COLUMNS = ["search_id", "user_id", "search_query", "search_datetime", "search_results_count"]


def _grams(text: Column, max_len: int) -> Column:
    """All distinct substrings of ``text`` of 1 .. ``max_len`` characters."""
    n = F.length(text)
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(n, F.lit(max_len))),
        lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(text, i, k)),
    )))


def title_index(titles: DataFrame, needed: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From catalog rows (column ``title``) builds:

    * ``weighted``: one row per lower-cased title ``lt`` with its row count ``w``;
    * ``postings``: (gram, lt, w) for every gram of 1..GRAM characters;
    * ``freq``: (gram, df) -- catalog rows whose title holds the gram.

    With ``needed`` (a column ``gram``), only those grams are kept before the
    postings are shuffled, so the index grows with the grams the queries
    use rather than with every gram of every title.
    """
    weighted = (
        titles.groupBy(F.lower(F.coalesce("title", F.lit(""))).alias("lt")).agg(F.count(F.lit(1)).alias("w"))
    )
    postings = weighted.where(F.length("lt") > 0).select(
        F.explode(_grams(F.col("lt"), GRAM)).alias("gram"), "lt", "w")
    if needed is not None:
        postings = postings.join(needed.select("gram").distinct(), "gram", "left_semi")
    freq = postings.groupBy("gram").agg(F.sum("w").alias("df"))
    return weighted, postings, freq


def _query_grams(lq: DataFrame) -> DataFrame:
    """(lq, len, gram): a query of at most GRAM characters is its own gram,
    a longer one has each of its GRAM-character substrings."""
    return lq.select("lq", "len", F.explode(F.when(
        F.col("len") <= GRAM, F.array(F.col("lq"))).otherwise(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.col("len") - GRAM + 1), lambda i: F.substring(F.col("lq"), i, GRAM))))
    ).alias("gram"))


def query_counts(queries: DataFrame, titles: DataFrame | None = None,
                 index: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """For each distinct query text (column ``q``, as typed) the number of
    catalog rows whose lower-cased title contains the lower-cased query.

    Pass ``titles`` (column ``title``) or a prebuilt ``title_index``.
    Returns (q, n); a NULL query is left out (it finds nothing).
    """
    qs = queries.select("q").where(F.col("q").isNotNull()).distinct().withColumn("lq", F.lower("q"))
    lq = qs.select("lq").distinct().withColumn("len", F.length("lq")).where(F.col("len") > 0)
    q_grams = _query_grams(lq)
    weighted, postings, freq = index if index is not None else title_index(titles, q_grams)
    total = weighted.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("n"))

    empty = qs.select("lq").where(F.col("lq") == "").distinct().select("lq", total.scalar().alias("n"))
    short = lq.where(F.col("len") <= GRAM).join(
        freq.withColumnRenamed("gram", "lq"), "lq", "left").select(
        "lq", F.coalesce(F.col("df"), F.lit(0)).alias("n"))

    long_q = lq.where(F.col("len") > GRAM)
    rated = q_grams.where(F.col("len") > GRAM).join(freq, "gram", "left") \
        .withColumn("df", F.coalesce("df", F.lit(0)))
    rarest = rated.groupBy("lq").agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"),
                                     F.min("df").alias("min_df"))
    candidates = rarest.where(F.col("min_df") > 0).join(postings, "gram", "inner") \
        .where(F.col("lt").contains(F.col("lq")))
    long_counts = long_q.select("lq").join(
        candidates.groupBy("lq").agg(F.sum("w").alias("n")), "lq", "left") \
        .select("lq", F.coalesce("n", F.lit(0)).alias("n"))

    counts = empty.unionByName(short).unionByName(long_counts)
    return qs.join(counts, "lq", "inner").select("q", F.col("n").cast("bigint").alias("n"))


def distinct_searches(searches: DataFrame) -> DataFrame:
    """One row per search id.  Rows equal in search_id are whole-row
    copies, so a hash ``distinct`` over the row gives the same result as a
    dedup on the id, without a sort-based first-value aggregate."""
    return searches.distinct()


def search_log(searches: DataFrame, titles: DataFrame | None = None,
               index: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per distinct search with the number of catalog rows its query
    finds; zero included, NULL queries count 0."""
    s = distinct_searches(searches)
    counts = query_counts(s.select(F.col("search_query").alias("q")), titles, index)
    return (
        s.join(counts, s["search_query"] == counts["q"], "left")
        .select("search_id", "user_id", "search_query", "search_datetime",
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("search_results_count"))
    )


def with_term(searches: DataFrame) -> DataFrame:
    return searches.withColumn("term", search_term(F.col("search_query"))).where(F.col("term").isNotNull())


def zero_result_searches(log: DataFrame) -> DataFrame:
    """Terms of searches that found nothing, with distinct searches and users."""
    return (
        with_term(log.where(F.col("search_results_count") == 0))
        .groupBy("term").agg(F.count_distinct("search_id").alias("n_searches"),
                             F.count_distinct("user_id").alias("n_users"))
    )


def top_search_terms(searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms searched by the most distinct search ids, ties by
    term in code point order.

    Repeats are removed per (term, search_id) before counting, so a hot term
    is counted with partial aggregation rather than in one task, and the
    top k is taken per partition before the final merge.
    """
    per_term = (
        with_term(searches).select("term", "search_id").distinct()
        .groupBy("term").agg(F.count(F.lit(1)).alias("n_searches"))
    )
    top = per_term.orderBy(F.col("n_searches").desc(), F.col("term").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_searches").desc(), F.col("term").asc())).cast("int").alias("rank_no"),
        "term", "n_searches")


def approx_top_search_terms(searches: DataFrame, support: float = 0.01, error: float = 0.005,
                            counters: int = 10_000) -> DataFrame:
    """Terms whose share of rows is at least ``support``, found in one pass
    with bounded memory per task.

    At most ``1 / (support - error)`` terms can have a share above
    ``support - error``, so that many of the sketch's top terms are looked
    at.  A term is reported when its estimate reaches ``support - error/2`` of
    all rows: every term at ``support`` is kept, none below
    ``support - error`` is, as ``counters`` keep the estimates far closer
    than ``error/2``.
    """
    k = round(1 / (support - error))
    top = with_term(searches).agg(F.expr(f"approx_top_k(term, {k}, {counters})").alias("top"),
                                  F.count(F.lit(1)).alias("n"))
    return top.select("n", F.inline("top").alias("term", "est_count")) \
        .where(F.col("est_count") >= (support - error / 2) * F.col("n")).select("term", "est_count")


def approx_daily_searchers(searches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null users per UTC day (HyperLogLog++)."""
    return searches.groupBy(F.to_date("search_datetime").alias("event_day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("est_users"))
