"""URL filtering with a curated list, falling back to mined association rules for unlisted URLs.

FP-growth finds the combinations of URL tokens associated with a verdict among labelled URLs. Rules
are pruned by support and confidence, and matched through an inverted index. As in classification
by association (Liu, Hsu and Ma, 1998), the matching rule with the highest confidence is applied.

MLlib's FP-growth has no maximum pattern length, so it is exponential in the tokens per URL. Here
the conditional pattern bases are DataFrames, all extended one token at a time up to the maximum
rule length. Every token of every labelled URL is counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.arrays import indices
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_URL_LIST_TYPE = "array<struct<verdict: string, host: string, path: string>>"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule has up to `rule_tokens` tokens. It must hold for at least `min_support` of the labelled
    URLs, at least `min_count` URLs, and at least `min_confidence` of the URLs that contain its
    tokens. A labelled URL with n frequent tokens costs O(n ** `rule_tokens`).
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.9
    rule_tokens: int = 3


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the host to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract a URL's distinct alphabetic tokens, prefixed with their part, e.g. `path:casino`."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def url_list(spark: SparkSession, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Create a DataFrame from a short curated list of (verdict, host, path) entries."""
    entry_array = F.array(*[F.struct(*map(F.lit, entry)) for entry in entries])
    return spark.range(1).select(F.inline(entry_array.cast(_URL_LIST_TYPE)))


def _match_rules(df: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`.

    Each rule is indexed only by its first token, which is its rarest.
    """
    postings = rules.select(
        F.col("tokens")[0].alias("token"), F.struct("*").alias("rule")
    )
    probes = df.withColumn("token", F.explode("tokens"))
    candidates = LookupTable(postings, ["token"], folder).attach(probes, how="inner")
    return candidates.filter(F.size(F.array_except("rule.tokens", "tokens")) == 0).drop(
        "token"
    )


def _merge_paths(paths: DataFrame) -> DataFrame:
    """Merge identical paths, summing their counts, and assign each a unique `path` id.

    A path represents `urls` labelled URLs, `blocks` of them blocked, that contain the tokens in
    `body` (the antecedent) and `rest` (its candidate extensions). `body_seen` is the total number
    of URLs that contain the body.
    """
    totals = [F.sum(name).alias(name) for name in ("urls", "blocks")]
    merged = paths.groupBy("body", "body_seen", "rest").agg(*totals)
    return merged.withColumn("path", F.monotonically_increasing_id())


def _conditional_paths(
    path_tokens: DataFrame, itemset_counts: DataFrame, folder: str
) -> DataFrame:
    """Build the paths for each body extended by one token, ordering tokens by ascending frequency.

    A token is pruned from longer bodies if it already yields a single verdict, or if it occurs in
    every URL that contains the body: any resulting rule would be dominated by a shorter one.
    """
    is_mixed = F.col("blocked").between(1, F.col("seen") - 1)
    extendable = itemset_counts.filter(is_mixed).select("body", "token", "seen")
    rank = F.when(F.size("body") == 0, F.col("seen")).otherwise(F.col("at"))
    ordered = (
        LookupTable(extendable, ["body", "token"], folder)
        .attach(path_tokens, how="inner")
        .groupBy("path", "body", "urls", "blocks")
        .agg(
            F.sort_array(F.collect_list(F.struct(rank, "token", "seen"))).alias("items")
        )
    )
    all_but_last = F.slice("items", 1, F.size("items") - 1)
    return ordered.select("*", F.posexplode(all_but_last).alias("at", "item")).select(
        F.array_append("body", F.col("item.token")).alias("body"),
        F.col("item.seen").alias("body_seen"),
        F.slice("items.token", F.col("at") + 2, F.size("items")).alias("rest"),
        "urls",
        "blocks",
    )


def _mine_confident_rules(
    labelled: DataFrame, config: RuleMiningConfig, folder: str
) -> DataFrame:
    """Mine frequent, high-confidence rules, including all those not dominated by a shorter rule."""
    initial_paths = labelled.select(
        F.array().cast("array<string>").alias("body"),
        F.lit(None).cast("long").alias("body_seen"),
        F.sort_array(url_tokens(F.col("url"))).alias("rest"),
        F.lit(1).alias("urls"),
        (F.col("verdict") == BLOCK).cast("int").alias("blocks"),
    )
    paths = materialize(_merge_paths(initial_paths), folder, total=F.sum("urls"))
    total, levels = paths.measures["total"] or 1, []
    n_urls = F.col("seen")
    n_blocked = F.col("blocked")
    freq = F.col("freq")

    def is_frequent(count: Column) -> Column:
        return (count >= max(config.min_count, 1)) & (
            count / total >= config.min_support
        )

    while True:
        path_tokens = paths.rows.select(
            "*", F.posexplode("rest").alias("at", "token")
        ).drop("rest")
        candidates = path_tokens.groupBy("body", "body_seen", "token").agg(
            F.sum("urls").alias("seen"), F.sum("blocks").alias("blocked")
        )
        reduces_support = ~n_urls.eqNullSafe(F.col("body_seen"))
        frequent = candidates.filter(
            reduces_support & is_frequent(F.greatest(n_blocked, n_urls - n_blocked))
        )
        itemset_counts = materialize(frequent, folder)
        levels.append(itemset_counts.rows)
        if len(levels) >= config.rule_tokens or not itemset_counts.row_count:
            break
        paths = materialize(
            _merge_paths(_conditional_paths(path_tokens, itemset_counts.rows, folder)),
            folder,
        )

    verdict_counts = F.create_map(
        F.lit(BLOCK), n_blocked, F.lit(ALLOW), n_urls - n_blocked
    )
    return (
        reduce(DataFrame.unionByName, levels)
        .select("*", F.explode(verdict_counts).alias("verdict", "freq"))
        .filter(is_frequent(freq) & (freq / n_urls >= config.min_confidence))
        .select(
            F.array_append("body", F.col("token")).alias("tokens"),
            "verdict",
            (freq / n_urls).alias("confidence"),
            (freq / total).alias("support"),
        )
        .filter(F.size("tokens") <= config.rule_tokens)
    )


def mine_url_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `confidence`, `support`) from rows of `url` and `verdict`.

    A rule is pruned if a proper subset of its tokens gives the same verdict with at least the same
    confidence. Rows with a verdict other than allow or block are ignored, duplicate rows each
    count, and too few rows produce no rules.
    """
    valid_urls = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    with workspace(labelled.sparkSession) as folder:
        rules = materialize(
            _mine_confident_rules(valid_urls, config, folder), folder
        ).rows
        dominated_rules = _match_rules(rules, rules, folder).filter(
            (F.size("rule.tokens") < F.size("tokens"))
            & (F.col("rule.verdict") == F.col("verdict"))
            & (F.col("rule.confidence") >= F.col("confidence"))
        )
        return materialize(
            rules.join(dominated_rules, ["tokens", "verdict"], "anti")
        ).rows


def _match_url_list(urls: DataFrame, curated_list: DataFrame, folder: str) -> DataFrame:
    """Return the longest matching `rule` and its `listed` verdict for each `url` the list covers."""

    def count_labels(host: str) -> Column:
        return F.regexp_count(host, F.lit(r"\.")) + 1

    valid_entries = curated_list.select("verdict", "host", "path").dropna()
    entries = materialize(
        valid_entries.select(
            _lower_ascii(F.col("host")).alias("domain"), "path", "verdict"
        ),
        folder,
        most_labels=F.max(count_labels("domain")),
    )
    depth = F.least(count_labels("host"), F.lit(entries.measures["most_labels"] or 0))
    domains = F.transform(
        indices(F.lit(1), depth + 1),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    hosts = urls.withColumn("host", url_host(F.col("url")))
    probes = hosts.withColumn("domain", F.explode(domains))
    domain_matches = LookupTable(entries, ["domain"]).attach(probes, how="inner")
    path_matches = domain_matches.filter(F.startswith(url_path(F.col("url")), "path"))
    rule = F.concat("domain", "path")
    sort_key = F.struct(
        F.length(rule), F.col("verdict") == BLOCK, rule.alias("rule"), "verdict"
    )
    longest_matches = path_matches.groupBy("url").agg(F.max(sort_key).alias("entry"))
    return longest_matches.select(
        "url", "entry.rule", F.col("entry.verdict").alias("listed")
    )


def apply_url_list(pages: DataFrame, curated_list: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `url`, `host` and `path` with the list's `rule` and `verdict`.

    An entry (verdict, host, path) matches that host and its subdomains if its path is a prefix of
    the URL's path. The longest entry takes precedence, with ties resolved to block. If none
    matches, rule and verdict are null. Null URLs become empty, and entries with a null are ignored.
    """
    url = F.col("url")
    page_urls = pages.select("page_id", F.coalesce(url, F.lit("")).alias("url"))
    with workspace(pages.sparkSession) as folder:
        verdicts = LookupTable(
            _match_url_list(page_urls.select("url"), curated_list, folder), ["url"]
        )
    return verdicts.attach(page_urls).select(
        "page_id",
        "url",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.col("listed").alias("verdict"),
    )


def weak_labels(list_results: DataFrame, unwanted_words: Sequence[str]) -> DataFrame:
    """Derive a `url` and a weak `verdict` label for rule mining from each `apply_url_list` row.

    A list covers a biased sample: if its only .com entry is a block, rules mined from the listed
    URLs alone block all of .com. Every URL is therefore labelled: block if one of its tokens is in
    the lowercase `unwanted_words`, otherwise the list's verdict, defaulting to allow (including for
    null and empty URLs).
    """
    words = F.transform(
        url_tokens(F.col("url")), lambda token: F.substring_index(token, ":", -1)
    )
    is_unwanted = F.arrays_overlap(
        words, F.lit(list(unwanted_words)).cast("array<string>")
    )
    verdict = F.coalesce(F.when(is_unwanted, BLOCK), "verdict", F.lit(ALLOW))
    return list_results.select("url", verdict.alias("verdict"))


def apply_url_rules(list_results: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill null verdicts from `apply_url_list` using the best mined rule, defaulting to allow.

    Rules are ranked by confidence, then support, with ties resolved to block. Adds the best rule's
    `mined_tokens` and `confidence`, which are null where no mined rule was applied.
    """
    pages = list_results.select("page_id", "url", "host", "path", "rule", "verdict")
    unlisted_urls = pages.filter(F.col("verdict").isNull()).select("url")
    sort_cols = ("rule.confidence", "rule.support", "rule.verdict", "rule.tokens")
    with workspace(list_results.sparkSession) as folder:
        matched = _match_rules(
            unlisted_urls.withColumn("tokens", url_tokens(F.col("url"))), rules, folder
        )
        best_rules = LookupTable(
            matched.groupBy("url").agg(F.max(F.struct(*sort_cols)).alias("best")),
            ["url"],
        )
    return best_rules.attach(pages).select(
        *pages.columns[:-1],
        F.coalesce("verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_tokens"),
        "best.confidence",
    )
