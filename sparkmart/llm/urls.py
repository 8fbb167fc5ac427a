"""URL filtering by a rule list and by association rules mined from pages.

A rule list names hosts and paths to allow or block. URLs it doesn't cover
are judged by association rules: FP-growth finds combinations of URL tokens
that are frequent among labelled URLs, those that predict a label with enough
support and confidence are kept, and an inverted index from tokens to rules
finds the ones a URL fulfils. A URL's label is the quality of its page's text,
so the rules learn where poor pages lie, not what the list says.

A URL has at most nine tokens, so there are at most 2^9 / MIN_SUPPORT
frequent combinations whatever the number of URLs, and the index has a bound.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.quality import KEEP_SCORE, labelled_sample, score, train
from sparkmart.llm.tables import table

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6
LABEL = "label="
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The list this job judges pages by: verdict, then host and path.
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


class TokenRule(NamedTuple):
    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def split_url(url: str | Column) -> tuple[Column, Column]:
    """(host, path): the host ends at the first `/`, `?` or `#` after `://`,
    with A-Z in lower case, and the path at `?` or `#`. Both are empty for
    null and for a URL without `://`."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """The distinct tokens of a URL: top-level domain, registered name, what
    stands before it, first folder, depth, file ending, scheme and query."""
    labels = F.split(host, r"\.")
    folders = F.split(path, "/")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(
        F.array(
            F.concat(F.lit("tld="), F.element_at(labels, -1)),
            F.concat(F.lit("site="), F.substring_index(host, ".", -2)),
            F.concat(F.lit("name="), F.substring_index(host, ".", -3)),
            F.concat(F.lit("first="), F.element_at(labels, 1)),
            F.concat(F.lit("folder="), F.coalesce(F.get(folders, F.lit(1)), F.lit(""))),
            F.concat(F.lit("depth="), F.least(F.size(folders), F.lit(9)).cast("string")),
            F.concat(F.lit("ending="), F.regexp_extract(path, r"\.(\w{1,8})$", 1)),
            F.concat(F.lit("scheme="), F.substring_index(F.coalesce(url, F.lit("")), "://", 1).substr(1, 8)),
            F.concat(F.lit("query="), F.array_join(F.array_sort(F.regexp_extract_all(query, F.lit(r"(?:^|&)([^=&]*)"), 1)), ",")),
        )
    )


def mine_rules(labelled: DataFrame, tokens: str = "tokens", label: str = "label", support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> list[TokenRule]:
    """Rules "these tokens, so this label" from labelled URLs, best first.

    A rule is left out when fewer of its tokens predict the same label at
    least as surely. Without labelled URLs there are no rules."""
    baskets = labelled.select(F.concat(tokens, F.array(F.concat(F.lit(LABEL), F.col(label)))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].startswith(LABEL)).collect()
    rules = [TokenRule(tuple(sorted(r.antecedent)), r.consequent[0].removeprefix(LABEL), r.confidence, r.support) for r in found]
    kept: list[TokenRule] = []
    general = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (len(r.tokens), r.tokens, r.verdict)):
        known = (g for t in rule.tokens for g in general[t, rule.verdict])
        if not any(g.confidence >= rule.confidence and set(g.tokens) <= set(rule.tokens) for g in known):
            kept.append(rule)
            general[rule.tokens[0], rule.verdict].append(rule)
    return sorted(kept, key=lambda r: (-r.confidence, -r.support, r.tokens))


class RuleIndex:
    """Finds the best mined rule that a set of tokens fulfils. Every rule is
    listed under the one of its tokens that the fewest rules have."""

    def __init__(self, rules: Sequence[TokenRule]):
        uses = Counter(t for rule in rules for t in rule.tokens)
        self._by_token = defaultdict(list)
        for place, rule in enumerate(rules):
            self._by_token[min(rule.tokens, key=lambda t: (uses[t], t))].append((place, frozenset(rule.tokens), rule.verdict))

    def verdict(self, tokens: Iterable[str]) -> str | None:
        given = set(tokens)
        fulfilled = (next(((n, v) for n, needed, v in self._by_token.get(t, ()) if needed <= given), None) for t in given)
        return min((f for f in fulfilled if f), default=(0, None))[1]


class HostRules:
    """A rule list (verdict, host and path) with lookup of the longest rule."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self._by_host = defaultdict(list)
        for verdict, rule in rules:
            host, _, path = rule.partition("/")
            self._by_host[host].append(("/" + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """(rule, verdict) of the longest rule for the host or a domain above
        it whose path begins the given one."""
        found, at = [], 0
        while at >= 0 and host:
            found += [(len(r), r, v) for p, r, v in self._by_host.get(host[at:], ()) if path.startswith(p)]
            dot = host.find(".", at)
            at = dot + 1 if dot >= 0 else -1
        return max(found)[1:] if found else (None, None)


def judge(df: DataFrame, id_col: str, url: str, listed: Sequence[tuple[str, str]], mined: Sequence[TokenRule] = (), default: str | None = "allow") -> DataFrame:
    """Per row: id, host, path, tokens, the listed rule (or null) and the
    verdict: the listed rule's, else the best mined rule's, else `default`."""
    host, path = split_url(url)
    parts = df.select(F.col(id_col), host.alias("host"), path.alias("path"), url_tokens(host, path, F.col(url)).alias("tokens"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, index = HostRules(listed), RuleIndex(mined)
        for batch in batches:
            columns = [batch.column(k) for k in range(4)]
            found = [hosts.find(h, p) for h, p in zip(columns[1].to_pylist(), columns[2].to_pylist(), strict=True)]
            verdicts = [v or index.verdict(t) or default for (_, v), t in zip(found, columns[3].to_pylist(), strict=True)]
            rules = [r for r, _ in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], names=[*batch.schema.names, "rule", "verdict"])

    id_type = df.schema[id_col].dataType.simpleString()
    return parts.mapInArrow(judged, f"`{id_col}` {id_type}, host string, path string, tokens array<string>, rule string, verdict string")


class _PageText(HTMLParser):
    """Collects the text outside of scripts and styles, a line per element."""

    def __init__(self):
        super().__init__()
        self.parts, self.hidden = [], False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.hidden = tag in ("script", "style")
        self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        self.hidden = False

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def page_text(html: str | None) -> str:
    """The readable text of a page; empty for null."""
    reader = _PageText()
    reader.feed(html or "")
    reader.close()
    return "".join(reader.parts).strip()


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The URL tokens of every page that has text, labelled `allow` when the
    quality model fitted to the labelled documents would keep the text, else
    `block`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(h.as_py()) for h in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["tokens", "text"])

    host, path = split_url("url")
    texts = pages.select(url_tokens(host, path, F.col("url")).alias("tokens"), "html").mapInArrow(read, "tokens array<string>, text string")
    scored = score(texts.where("text != ''"), train(labelled_sample(documents, labels)))
    return scored.select("tokens", F.when(F.col("score") >= KEEP_SCORE, "allow").otherwise("block").alias("label"))


def run_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, by the rule list or else by rules
    mined from the quality of all pages' texts."""
    pages = table(spark, data_dir, "pages")
    rules = mine_rules(label_pages(pages, table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))
    return judge(pages, "page_id", "url", PAGE_RULES, rules).select("page_id", "host", "path", "rule", "verdict")
