"""URL filtering with site allow/block lists and association rules, using only Spark built-ins.

FP-growth mines labelled examples for sets of URL tokens that predict a verdict. Rules that meet
the support and confidence thresholds are indexed by their rarest token, so a URL is only checked
against rules whose index token it contains.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from fadeline.llm import tables

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return tables.ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct, lowercase, non-numeric tokens prefixed by URL part, e.g. `host:casino`."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(_TOKEN_PATTERN), 0
        )
        non_numeric = F.filter(words, lambda word: word.rlike(r"\p{L}"))
        return transform(non_numeric, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def site_rules(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Build the `sites` DataFrame for `filter_urls` from a short list of (verdict, host, path)."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed = rows.cast("array<struct<verdict:string, host:string, path:string>>")
    return spark.range(1, numPartitions=1).select(inline(typed))


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    *,
    min_count: int = 10,
    basket_tokens: int = 12,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `confidence`, `support`, `index_token`) from labelled URLs.

    A rule must hold for at least a `min_support` fraction of the examples and at least `min_count`
    of them, and its confidence must reach `min_confidence`. It is pruned if removing one token
    gives equal or higher confidence. Examples whose verdict is neither `allow` nor `block` are
    ignored. Every other row, including duplicates, counts as one example with all of its tokens.

    FP-growth enumerates all 2 ** n subsets of n frequently co-occurring tokens. If the number of
    URLs with more than `basket_tokens` frequent tokens reaches the support threshold, the same
    rules are mined level-wise instead, adding one token at a time while confidence can improve.
    """
    labelled = examples.select(
        col(url_col).cast("string").alias("url"),
        col(verdict_col).cast("string").alias("verdict"),
    ).filter(col("verdict").isin(ALLOW, BLOCK))
    labelled = tables.store(
        labelled.withColumn("number", monotonically_increasing_id())
    )
    n_examples = max(1, labelled.count())
    min_support_count = max(1, min_count, math.ceil(min_support * n_examples))

    tokens = labelled.select(
        "number", "verdict", explode(url_tokens(col("url"))).alias("token")
    )
    counts = tokens.groupBy("token").agg(count("*").alias("uses"))
    frequent_tokens = tables.store(counts.filter(col("uses") >= min_support_count))
    baskets = tables.store(
        tables.skew_aware_join(tokens, frequent_tokens, ["token"], ["number"])
        .groupBy("number", "verdict")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    if baskets.filter(size("tokens") > basket_tokens).count() < min_support_count:
        mined_rules = _mine_rules_fp_growth(baskets, min_support_count, min_confidence)
    else:
        mined_rules = _mine_rules_levelwise(baskets, min_support_count, min_confidence)

    support = (col("right") / n_examples).alias("support")
    rules = tables.store(mined_rules.select("tokens", "verdict", "confidence", support))
    return tables.store(
        _prune_and_index(rules, frequent_tokens.withColumnRenamed("uses", "freq"))
    )


def filter_urls(
    df: DataFrame,
    sites: DataFrame,
    rules: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule`, `confidence` and `verdict` to every row.

    A row of `sites` (`verdict`, `host`, `path`) matches URLs on its host or any subdomain by path
    prefix. The longest match sets the verdict and is reported in `rule`. If no site matches, the
    mined `rules` whose tokens all occur in the URL are ranked by confidence, then support. In both
    cases, ties resolve to `block`. Unmatched URLs are allowed, as are URLs that are null or lack
    `://`, which get an empty host and path. Sites with a null field are ignored.
    """
    tmp_col = tables.unique_column_name(df, "url_key")
    url = coalesce(col(url_col).cast("string"), lit(""))
    urls = df.groupBy(url.alias("url")).agg(count("*").alias("uses"))
    urls = tables.store(urls.withColumn("number", monotonically_increasing_id()))
    matches = _site_matches(urls, sites).unionByName(
        _rule_matches(urls, rules), allowMissingColumns=True
    )
    best_matches = matches.groupBy("url", "uses").agg(
        F.max("site").alias("site"), F.max("mined").alias("mined")
    )

    packed = df.select(
        struct("*").alias(tmp_col), url.alias("url"), col(id_col).alias("id")
    )
    joined = tables.skew_aware_join(
        packed, tables.store(best_matches), ["url"], ["id"], "left"
    )
    result = col(tmp_col)
    site, mined = result["site"], result["mined"]
    return (
        joined.select(f"{tmp_col}.*", struct("site", "mined").alias(tmp_col))
        .withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "rule": site["rule"],
                "mined_rule": mined["tokens"],
                "confidence": mined["confidence"],
                "verdict": coalesce(site["verdict"], mined["verdict"], lit(ALLOW)),
            }
        )
        .drop(tmp_col)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _mine_rules_fp_growth(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine all rules that meet `min_confidence` and hold for at least `min_count` baskets."""
    n_baskets = max(1, baskets.count())
    support = min(1.0, (min_count - 0.5) / n_baskets)
    cores = baskets.sparkSession.sparkContext.defaultParallelism
    fp_growth = FPGrowth(
        minSupport=support, minConfidence=min_confidence, numPartitions=cores
    )
    model = fp_growth.fit(
        baskets.select(array_append("tokens", col("verdict")).alias("items"))
    )
    return model.associationRules.select(
        array_sort("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * n_baskets).alias("right"),
    ).filter(col("verdict").isin(ALLOW, BLOCK) & (col("right") >= min_count))


def _mine_rules_levelwise(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine, level by level, the FP-growth rules in which every token eliminates a false positive.

    A token that eliminates none cannot improve the confidence of the rule or any extension of it.
    Those rules would all be pruned, so they are not extended.
    """

    def extend_itemsets(df: DataFrame) -> DataFrame:
        return df.select("*", posexplode("later").alias("place", "token")).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("later", col("place") + 2, size("later")).alias("later"),
            *passthrough_cols,
        )

    rule_key = ["tokens", "verdict"]
    passthrough_cols = ["verdict", "label", "number", "copies"]
    matches = (
        baskets.groupBy(col("tokens").alias("later"), col("verdict").alias("label"))
        .agg(F.min("number").alias("number"), count("*").alias("copies"))
        .withColumn("tokens", array().cast("array<string>"))
        .withColumn("verdict", explode(lit([ALLOW, BLOCK])))
    )
    n_correct = F.sum(when(col("label") == col("verdict"), col("copies")))
    levels = []
    while not levels or not levels[-1].filter("wrong > 0").isEmpty():
        matches = extend_itemsets(tables.store(matches))
        rules = matches.groupBy(rule_key).agg(
            n_correct.alias("right"),
            (F.sum("copies") - n_correct).alias("wrong"),
            count("*").alias("uses"),
        )
        rules = rules.filter(col("right") >= min_count)
        levels.append(
            tables.store(
                _filter_improving_rules(rules, levels[-1]) if levels else rules
            )
        )
        extendable = levels[-1].filter("wrong > 0").select(*rule_key, "uses")
        matches = tables.skew_aware_join(
            matches, extendable, rule_key, ["number"]
        ).drop("uses")
    confidence = col("right") / (col("right") + col("wrong"))
    rules = reduce(DataFrame.unionByName, levels).withColumn("confidence", confidence)
    return rules.filter(col("confidence") >= min_confidence)


def _filter_improving_rules(rules: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Keep rules where dropping any one token gives a `prev_level` rule with more false positives."""
    parent_rules = prev_level.selectExpr(
        "tokens AS rest", "verdict", "wrong AS without_token"
    )
    return (
        rules.withColumn("token", explode("tokens"))
        .withColumn("rest", array_remove("tokens", col("token")))
        .join(parent_rules, ["rest", "verdict"])
        .groupBy(rules.columns)
        .agg(count_if(col("wrong") < col("without_token")).alias("useful"))
        .filter(col("useful") == size("tokens"))
        .drop("useful")
    )


def _prune_and_index(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Drop rules with a token that adds no confidence, and index the rest by their rarest token."""
    parent_rules = rules.selectExpr(
        "tokens AS rest", "verdict", "confidence AS without_token"
    )
    return (
        rules.withColumn("token", explode("tokens"))
        .withColumn("rest", array_remove("tokens", col("token")))
        .join(parent_rules, ["rest", "verdict"], "left")
        .join(frequencies, "token")
        .groupBy(rules.columns)
        .agg(
            F.min(struct("freq", "token"))["token"].alias("index_token"),
            F.max("without_token").alias("rival"),
        )
        .filter("rival IS NULL OR confidence > rival")
        .drop("rival")
    )


def _site_matches(urls: DataFrame, sites: DataFrame) -> DataFrame:
    """Look up each URL's host and parent domains, up to the maximum domain depth in `sites`."""
    index = tables.store(
        sites.select(
            tables.ascii_lower(col("host")).alias("key"), "path", "verdict"
        ).dropna()
    )
    max_depth = index.agg(F.max(size(split("key", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    probes = urls.withColumn("host", url_host(col("url")))
    rule = concat("key", "path")
    site = struct(length(rule).alias("length"), "verdict", rule.alias("rule")).alias(
        "site"
    )
    return (
        _join_index(probes, array_distinct(domains), index)
        .filter(url_path(col("url")).startswith(col("path")))
        .select("url", "uses", site)
    )


def _rule_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    probes = urls.withColumn("own", url_tokens(col("url")))
    mined = struct("confidence", "support", "verdict", "tokens").alias("mined")
    return (
        _join_index(probes, col("own"), rules.withColumnRenamed("index_token", "key"))
        .filter(size(array_except("tokens", "own")) == 0)
        .select("url", "uses", mined)
    )


def _join_index(urls: DataFrame, keys: Column, index: DataFrame) -> DataFrame:
    """Join distinct URLs to an index on each of their `keys`, which may be heavily skewed.

    If the index is too large to broadcast, only a numeric URL id is shuffled with each key.
    """
    if tables.is_broadcastable(index):
        return urls.withColumn("key", explode(keys)).join(broadcast(index), "key")
    probes = urls.select("number", explode(keys).alias("key"))
    key_counts = probes.groupBy("key").agg(count("*").alias("uses"))
    matches = tables.skew_aware_join(
        probes, tables.store(index.join(key_counts, "key")), ["key"], ["number"]
    )
    return matches.drop("uses").join(urls, "number")
