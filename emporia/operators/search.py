"""Keyword search over a day's sale rows: tokens, matching, BM25 ranking, paging and facets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.text import dictionary_pattern, tokenize
from emporia.operators.ranking import with_global_rank
from emporia.operators.sales import SALE_COLUMNS

# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75
SCORE_DIGITS = 6

# Age bands of the age facet: label and [low, high) bounds in years.
AGE_BANDS = [("20以下", None, 20), ("20以上30以下", 20, 30), ("30以上", 30, None)]
# Gender facet labels: exactly 'M' is male, any other value female.
MALE_LABEL = "男"
FEMALE_LABEL = "女"
NUMERIC_FIELDS = ("sku_price", "user_age")


def _as_date(day) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def tokenize_product_names(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Search tokens of every product name."""
    pattern = dictionary_pattern(dictionary)
    return products.select(F.col("id").alias("sku_id"), "sku_name", tokenize(F.col("sku_name"), pattern).alias("tokens"))


def keyword_tokens(keyword: str | None, pattern: Column) -> Column:
    """The keyword's tokens, tokenized like product names."""
    return tokenize(F.lit(keyword).cast("string"), pattern)


def matches_all(tokens: Column, query_tokens: Column) -> Column:
    """True when ``tokens`` hold every query token; a query without tokens matches nothing."""
    return (F.size(query_tokens) > 0) & F.forall(query_tokens, lambda t: F.array_contains(tokens, t))


def day_documents(sales: DataFrame, day, pattern: Column, keyword: str | None = None) -> DataFrame:
    """The day's sale rows with their name tokens and the keyword's distinct tokens ``q``.

    On a stored table the day filter prunes partitions. Subquery results are
    bound to columns here, before any higher-order function refers to them.
    """
    d = _as_date(day)
    return (sales.where(F.col("dt") == F.lit(d))
            .withColumn("tokens", tokenize(F.col("sku_name"), pattern))
            .withColumn("q", F.array_distinct(keyword_tokens(keyword, pattern))))


def keyword_search_hits(sales: DataFrame, dictionary: DataFrame, day, keyword: str | None,
                        ranked: bool = True) -> DataFrame:
    """The day's sale rows holding every keyword token, with BM25 score and (optionally) rank.

    Corpus statistics (document count, mean length, document frequency of each
    keyword token) are small aggregates evaluated as scalar subqueries, so the
    score is a plain expression over each hit.
    """
    pattern = dictionary_pattern(dictionary)
    docs = day_documents(sales, day, pattern, keyword)
    corpus = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("avgdl")) \
        .select(F.struct("n", "avgdl").alias("s")).scalar()
    # Document frequency of each keyword token: one group per token, at most a few rows.
    per_token = (docs.select(F.explode("q").alias("t"), "tokens")
                 .groupBy("t").agg(F.count_if(F.array_contains(F.col("tokens"), F.col("t"))).alias("c")))
    dfs = per_token.agg(F.map_from_entries(F.collect_list(F.struct("t", "c"))).alias("m")).scalar()
    hits = (docs.where(matches_all(F.col("tokens"), F.col("q")))
            .withColumn("corpus", corpus).withColumn("dfs", dfs))
    n, avgdl = F.col("corpus.n"), F.col("corpus.avgdl")
    dl = F.size("tokens")

    def term(t):
        tf = F.size(F.filter(F.col("tokens"), lambda x: x == t))
        df_t = F.coalesce(F.try_element_at(F.col("dfs"), t), F.lit(0))
        idf = F.log(F.lit(1.0) + (n - df_t + F.lit(0.5)) / (df_t + F.lit(0.5)))
        norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * dl / avgdl)
        return idf * tf * F.lit(BM25_K1 + 1) / (tf + norm)

    score = F.aggregate(F.transform(F.col("q"), term), F.lit(0.0).cast("double"), lambda a, x: a + x)
    scored = hits.withColumn("score", score)
    if not ranked:
        return scored.select("score", *SALE_COLUMNS)
    order = [F.round("score", SCORE_DIGITS).desc(), F.col("order_detail_id").asc()]
    return with_global_rank(scored.select("score", *SALE_COLUMNS), order).select("rank", "score", *SALE_COLUMNS)


def search_page(sales: DataFrame, dictionary: DataFrame, day, keyword: str | None, page: int = 1,
                size: int = 10) -> DataFrame:
    """Hits ranked ``(page-1)*size + 1`` to ``page*size``, cut from the global ranking, which no task holds whole."""
    if page is None or size is None or page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got page={page!r} size={size!r}")
    ranked = keyword_search_hits(sales, dictionary, day, keyword)
    return ranked.where((F.col("rank") > F.lit((page - 1) * size)) & (F.col("rank") <= F.lit(page * size)))


def search_total(sales: DataFrame, dictionary: DataFrame, day, keyword: str | None) -> DataFrame:
    """Number of the day's hits for the keyword, before paging; one row."""
    docs = day_documents(sales, day, dictionary_pattern(dictionary), keyword)
    return docs.agg(F.count_if(matches_all(F.col("tokens"), F.col("q"))).alias("total"))


def _as_text(col: str) -> Column:
    c = F.col(col)
    if col == "dt":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def terms_facet(hits: DataFrame, field: str = "user_level") -> DataFrame:
    """Hits per non-null value of ``field``, values as text."""
    if field not in SALE_COLUMNS:
        raise ValueError(f"not a sale field: {field!r}")
    return (hits.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("raw"))
            .agg(F.count(F.lit(1)).alias("hits")).select(_as_text("raw").alias("value"), "hits", "raw"))


def top_k_terms(hits: DataFrame, field: str = "user_gender", k: int = 2) -> DataFrame:
    """The ``k`` largest buckets of a facet; ties go to the smaller value."""
    if k is None or k < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    facet = terms_facet(hits, field)
    order = [F.col("hits").desc(), F.col("raw").asc()]
    top = facet.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value", "hits")


def gender_distribution(hits: DataFrame) -> DataFrame:
    """The two largest gender buckets of the hits, labelled male or female."""
    top = top_k_terms(hits, "user_gender", 2)
    label = F.when(F.col("value") == "M", F.lit(MALE_LABEL)).otherwise(F.lit(FEMALE_LABEL))
    return top.select(F.col("value").alias("gender"), label.alias("name"), F.col("hits").alias("value"))


def age_band_distribution(hits: DataFrame) -> DataFrame:
    """Hits in the three age bands; all three rows always appear."""
    age = F.col("user_age")
    counts = []
    for name, low, high in AGE_BANDS:
        cond = age.isNotNull()
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age < high)
        counts.append(F.count_if(cond).alias(f"b{len(counts)}"))
    one = hits.agg(*counts)
    stacked = ", ".join(f"'{name}', b{i}" for i, (name, _, _) in enumerate(AGE_BANDS))
    return one.selectExpr(f"stack({len(AGE_BANDS)}, {stacked}) as (name, value)") \
        .select("name", F.col("value").cast("bigint").alias("value"))


def facet_share(hits: DataFrame) -> DataFrame:
    """Both pie-chart facets with each bucket's percentage of its facet."""
    gender = gender_distribution(hits).select(F.lit("gender").alias("facet"), F.col("gender").alias("bucket"),
                                              "name", "value")
    age = age_band_distribution(hits).select(F.lit("age").alias("facet"), F.col("name").alias("bucket"),
                                             "name", "value")
    both = gender.unionByName(age)
    total = F.sum("value").over(Window.partitionBy("facet"))
    return both.withColumn("percent", F.when(total != 0, F.lit(100.0) * F.col("value") / total))


def search_requests_answer(requests: DataFrame, sales: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Answer every logged search request in one batch: status, total hits and rows on the page.

    Requests are reduced to distinct (day, token set) queries, and sales to
    row counts per day and product name, so the search grows with the range
    of products and not with sales. Each query meets only the names that hold
    its rarest token; those are checked for the remaining tokens.
    """
    pattern = dictionary_pattern(dictionary)
    valid_date = F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("date").try_cast("date").isNotNull()
    status = (F.when(~F.coalesce(valid_date, F.lit(False)), "bad_date")
              .when(F.col("startpage").isNull() | F.col("size").isNull()
                    | (F.col("startpage") < 1) | (F.col("size") < 1), "bad_page")
              .otherwise("ok"))
    reqs = requests.select("request_id", "startpage", "size", status.alias("status"),
                           F.when(status == "ok", F.col("date").try_cast("date")).alias("day"),
                           F.sort_array(F.array_distinct(tokenize(F.col("keyword"), pattern))).alias("q"))
    queries = reqs.where((F.col("status") == "ok") & (F.size("q") > 0)).select("day", "q").distinct()

    names = (sales.groupBy("dt", "sku_name").agg(F.count(F.lit(1)).alias("rows"))
             .select("dt", "rows", tokenize(F.col("sku_name"), pattern).alias("tokens")))
    postings = names.select("dt", "rows", "tokens", F.explode(F.array_distinct("tokens")).alias("token"))
    doc_freq = postings.groupBy("dt", "token").agg(F.count(F.lit(1)).alias("df"))
    q_terms = queries.select("day", "q", F.explode("q").alias("token"))
    q_df = q_terms.join(doc_freq, (q_terms["day"] == doc_freq["dt"]) & (q_terms["token"] == doc_freq["token"]), "left") \
        .select("day", "q", q_terms["token"], F.coalesce("df", F.lit(0)).alias("df"))
    rarest = q_df.groupBy("day", "q").agg(F.min(F.struct("df", "token")).alias("r")) \
        .select("day", "q", F.col("r.token").alias("token"), F.col("r.df").alias("df"))
    cands = rarest.where(F.col("df") > 0).join(
        postings, (rarest["day"] == postings["dt"]) & (rarest["token"] == postings["token"]), "inner")
    totals = (cands.where(F.forall("q", lambda t: F.array_contains(F.col("tokens"), t)))
              .groupBy("day", "q").agg(F.sum("rows").alias("hits")))
    answered = reqs.join(totals, ["day", "q"], "left")
    total = F.when(F.col("status") == "ok", F.coalesce(F.col("hits"), F.lit(0))).cast("bigint")
    skip = (F.col("startpage").cast("bigint") - 1) * F.col("size")
    page_rows = F.when(F.col("status") == "ok",
                       F.greatest(F.lit(0), F.least(F.col("size").cast("bigint"), total - skip))).cast("int")
    return answered.select("request_id", "status", total.alias("total"), page_rows.alias("page_rows"))


__all__ = ["age_band_distribution", "facet_share", "gender_distribution", "keyword_search_hits", "search_page",
           "search_requests_answer", "search_total", "terms_facet", "tokenize_product_names", "top_k_terms",
]


# Titles of the two facets in the search response: gender distribution, age distribution.
GENDER_TITLE = "用户性别分布"
AGE_TITLE = "用户年龄分布"


def sale_search_report(sales: DataFrame, dictionary: DataFrame, day, keyword: str | None, page: int = 1,
                       size: int = 10) -> DataFrame:
    """The whole search response as one row: total, both facets (gender first) and one page of hits.

    Every part is a small aggregate (a count, at most five facet buckets, one
    page of rows) evaluated as a scalar subquery, so nothing is cross-joined
    and no unbounded list is collected.
    """
    hits = keyword_search_hits(sales, dictionary, day, keyword, ranked=False)
    gender = gender_distribution(hits).agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("value")).alias("k"), "gender", "name", "value"))),
                    lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value"))).alias("o")).scalar()
    age_rows = age_band_distribution(hits).withColumn(
        "k", F.when(F.col("name") == AGE_BANDS[0][0], 0).when(F.col("name") == AGE_BANDS[1][0], 1).otherwise(2))
    age = age_rows.agg(F.transform(F.sort_array(F.collect_list(F.struct("k", "name", "value"))),
                                   lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value"))).alias("o")).scalar()
    page_rows = search_page(sales, dictionary, day, keyword, page, size)
    detail = page_rows.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", *SALE_COLUMNS))),
                                       lambda x: F.struct(*[x[c].alias(c) for c in SALE_COLUMNS])).alias("d")).scalar()
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    stats = F.array(F.struct(F.lit(GENDER_TITLE).alias("title"), gender.alias("options")),
                    F.struct(F.lit(AGE_TITLE).alias("title"), age.alias("options")))
    return total.select("total", stats.alias("stats"), detail.alias("detail"))
