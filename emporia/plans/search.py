"""Keyword-search jobs over the wide sale table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia import DEFAULT_DAY, DEFAULT_KEYWORD
from emporia.operators import search
from emporia.plans.sales import stored_sale_rows
from emporia.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str):
    return stored_sale_rows(spark, base_dir), read_table(spark, base_dir, "search_dictionary")


def tokenize_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search tokens of every product name."""
    return search.tokenize_product_names(read_table(spark, base_dir, "sku_info"),
                                         read_table(spark, base_dir, "search_dictionary"))


def keyword_search_hits(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD) -> DataFrame:
    """The day's sale rows holding every keyword token, scored and ranked."""
    s, d = _inputs(spark, base_dir)
    return search.keyword_search_hits(s, d, day, keyword)


def _unranked_hits(spark, base_dir, day, keyword):
    s, d = _inputs(spark, base_dir)
    return search.keyword_search_hits(s, d, day, keyword, ranked=False)


def search_page(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD, page: int = 1,
                size: int = 10) -> DataFrame:
    """One page of the ranked hits."""
    s, d = _inputs(spark, base_dir)
    return search.search_page(s, d, day, keyword, page, size)


def search_total(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD) -> DataFrame:
    """Number of hits before paging."""
    s, d = _inputs(spark, base_dir)
    return search.search_total(s, d, day, keyword)


def gender_distribution(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD) -> DataFrame:
    """The two largest buyer-gender buckets of the hits."""
    return search.gender_distribution(_unranked_hits(spark, base_dir, day, keyword))


def age_band_distribution(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD) -> DataFrame:
    """The hits in three buyer-age bands."""
    return search.age_band_distribution(_unranked_hits(spark, base_dir, day, keyword))


def terms_facet(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD,
                field: str = "user_level") -> DataFrame:
    """Hits per value of a sale field."""
    return search.terms_facet(_unranked_hits(spark, base_dir, day, keyword), field).select("value", "hits")


def top_k_terms(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD,
                field: str = "user_gender", k: int = 2) -> DataFrame:
    """The k largest buckets of a facet."""
    return search.top_k_terms(_unranked_hits(spark, base_dir, day, keyword), field, k)


def facet_share(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD) -> DataFrame:
    """Each facet bucket's percentage of its facet."""
    return search.facet_share(_unranked_hits(spark, base_dir, day, keyword))


def search_requests_answer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every logged search request, malformed ones rejected."""
    s, d = _inputs(spark, base_dir)
    return search.search_requests_answer(read_table(spark, base_dir, "search_requests"), s, d)


def sale_search_report(spark: SparkSession, base_dir: str, day=DEFAULT_DAY, keyword=DEFAULT_KEYWORD, page: int = 1,
                       size: int = 10) -> DataFrame:
    """The whole search response in one row."""
    s, d = _inputs(spark, base_dir)
    return search.sale_search_report(s, d, day, keyword, page, size)
