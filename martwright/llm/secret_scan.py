"""Secret scanning with a trigram index, using only built-in Spark functions.

A single pass indexes the trigrams used by the rules. Intersecting their posting lists gives the
candidate documents for each rule, and the rule's regex runs only on those. Additional rules are
therefore cheap, unless they have no required trigrams and must scan every text.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.documents import document_key, disable_broadcast, join_findings
from martwright.llm.trigram_queries import Clause, build_trigram_query
from martwright.operators.grouping import summarize
from martwright.workspace import materialize

# Each clause uses one bit of a long. Dropping extra clauses is safe: it only adds candidates.
_MAX_CLAUSES = 63


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    A match whose capture ``group`` is shorter than ``min_length`` is discarded, and the matched text
    is not rescanned. ``pattern`` must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def query(self) -> list[Clause]:
        """Return the trigram clauses a candidate must satisfy. An empty list matches every text."""
        return build_trigram_query(self.pattern)[:_MAX_CLAUSES]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s:/@]{4,}+@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``docs`` for secrets and return ``doc_id`` and ``secrets`` for every row.

    ``secrets`` is a sorted array with the ``start``, ``rule`` (index into ``rules``), ``kind`` and
    ``end`` of each match. Offsets are zero-based code point positions with an exclusive end.
    Matches from different rules may overlap.

    Null and empty texts get an empty array. Each row is scanned independently and in full, even if
    its id is null or duplicated. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(document_key().alias("key"), "text")
    trigrams = {
        trigram for rule in rules for clause in rule.query() for trigram in clause
    }
    candidates = materialize(
        find_candidates(build_trigram_index(texts, trigrams), rules)
    )
    spans = _verify_candidates(
        texts.join(disable_broadcast(candidates), "key", "left"), rules
    )
    secret = F.struct("start", "rule", "kind", "end")
    findings = materialize(
        summarize(spans, ["key"], secrets=F.sort_array(F.collect_list(secret)))
    )
    empty_array = F.array().cast(findings.schema["secrets"].dataType)
    annotated_docs = join_findings(
        docs, findings, lambda secrets: {"secrets": F.coalesce(secrets, empty_array)}
    )
    return annotated_docs.select("doc_id", "secrets")


def build_trigram_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build an inverted index from each lowercase trigram to the keys of the texts containing it."""
    lookahead_pattern = F.lit(f"(?i)(?=({_trie_pattern(sorted(trigrams)) or '(?!)'}))")
    matches = F.array_distinct(F.regexp_extract_all("text", lookahead_pattern, 1))
    normalized_trigrams = F.array_distinct(
        F.transform(matches, lambda trigram: F.lower(trigram))
    )
    return texts.select(F.explode(normalized_trigrams).alias("trigram"), "key")


def find_candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each candidate ``key`` with the indices of the ``rules`` whose query it satisfies."""
    # Safe to broadcast: there is one row per rule trigram, regardless of corpus size.
    terms = [
        F.struct(F.lit(trigram), F.lit(rule_index), F.lit(1 << bit), F.lit(len(query)))
        for rule_index, query in enumerate(rule.query() for rule in rules)
        for bit, clause in enumerate(query)
        for trigram in sorted(clause)
    ]
    term_type = (
        "array<struct<trigram: string, rule: int, clause: long, n_clauses: int>>"
    )
    one_row = postings.sparkSession.range(1, numPartitions=1)
    term_lookup = one_row.select(F.inline(F.array(*terms).cast(term_type)))
    matched_clauses = summarize(
        postings.join(F.broadcast(term_lookup), "trigram"),
        ["key", "rule", "n_clauses"],
        clauses=F.bit_or("clause"),
    )
    candidates = matched_clauses.where(F.bit_count("clauses") == F.col("n_clauses"))
    return summarize(candidates, ["key"], rules=F.collect_list("rule"))


def _trie_pattern(words: list[str]) -> str:
    """Build a trie regex from sorted, equal-length ``words`` so shared prefixes are tested once."""
    if not any(words):
        return ""
    branches = [
        re.escape(first_char) + _trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(words, key=lambda word: word[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _verify_candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per regex match, with offsets from a running sum of gap and match lengths."""
    matches = F.flatten(
        F.array_compact(
            F.array(
                *[_extract_matches_with_gaps(i, rule) for i, rule in enumerate(rules)]
            )
        )
    )
    matches = texts.select("key", F.inline(matches)).distinct()
    match_window = Window.partitionBy("key", "rule").orderBy("number")
    matches_with_end = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
    )
    return matches_with_end.where("counts").withColumn(
        "start", F.col("end") - F.col("length")
    )


def _extract_matches_with_gaps(rule_index: int, rule: Rule) -> Column:
    """Return each match with its preceding gap, or null unless the text is a matching candidate."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            match_index.alias("number"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["value"]) >= rule.min_length).alias("counts"),
        )

    is_candidate = F.array_contains("rules", rule_index).eqNullSafe(True) | F.lit(
        not rule.query()
    )
    return F.when(
        is_candidate & F.col("text").rlike(rule.pattern),
        F.transform(matches, build_match_struct),
    )
