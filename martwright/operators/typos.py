"""Fuzzy matching of strings within edit distance 1, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.operators.joins import having_match, pair_up
from martwright.workspace import materialize


def find_single_edit_edges(
    df: DataFrame, block_cols: Sequence[str], text_col: str, node_col: str
) -> DataFrame:
    """Return edges connecting nodes in the same block whose strings are equal or one edit apart.

    An edit inserts, deletes or substitutes one code point. Each string gets blocking keys for every
    position by hashing the characters on either side. Two strings share a key only if they differ
    at just that position, so linking each to the key's smallest id connects them all. The edges
    have the same connected components as the full match graph, and the cost is linear in the total
    length of the strings.
    """
    texts = summarize_non_null_keys(df, [*block_cols, text_col], _node=F.min(node_col))
    exact_edges = pair_up(df, texts, [*block_cols, text_col]).select(node_col, "_node")

    multi_text_blocks = summarize(texts, block_cols, _n_texts=F.count("*")).where(
        F.col("_n_texts") > 1
    )
    texts = having_match(texts, multi_text_blocks, block_cols).select(
        F.unhex(F.md5(F.to_json(F.struct(*block_cols, text_col)))).alias("id"),
        F.xxhash64(*block_cols).alias("block"),
        F.col(text_col).alias("text"),
        F.col("_node").alias("node"),
    )
    texts = materialize(texts)
    blocking_keys = _generate_blocking_keys(texts)
    id_bounds = summarize(
        blocking_keys, ["file"], smallest=F.min("id"), largest=F.max("id")
    )
    shared_keys = id_bounds.where(F.col("smallest") != F.col("largest"))
    candidates = (
        pair_up(blocking_keys, shared_keys, "file").select("id", "smallest").distinct()
    )

    other_texts = texts.select("id", "text", "node").toDF(
        "smallest", "other_text", "other_node"
    )
    text_pairs = pair_up(pair_up(candidates, texts, "id"), other_texts, "smallest")
    fuzzy_matches = text_pairs.where(
        F.levenshtein("text", "other_text", threshold=1) == 1
    )
    return exact_edges.union(fuzzy_matches.select("node", "other_node"))


def _generate_blocking_keys(texts: DataFrame) -> DataFrame:
    """Return each string's ``id`` with a blocking key (``file``) per deletion or insertion point.

    Prefix characters are hashed with their offset from the start, and suffix characters with their
    offset from the end, so an edit between them changes neither hash.
    """
    length, position = F.col("length"), F.col("place")
    chars = texts.select(
        "id", "block", "text", F.length("text").alias("length")
    ).select(
        "id",
        "block",
        "length",
        F.posexplode(F.split(F.concat("text", F.lit("$")), "")).alias(
            "place", "letter"
        ),
    )
    prefix_window = (
        Window.partitionBy("id")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = prefix_window.orderBy(position.desc())
    suffix_char_hash = F.xxhash64("letter", length - position)
    prefix_hash = F.zeroifnull(
        F.bit_xor(F.xxhash64("letter", position)).over(prefix_window)
    )
    suffix_hash = F.zeroifnull(F.bit_xor(suffix_char_hash).over(suffix_window))
    keys = [
        F.xxhash64("block", prefix_hash, suffix)
        for suffix in (suffix_hash, suffix_hash.bitwiseXOR(suffix_char_hash))
    ]
    hashed = chars.select("id", F.array(*keys).alias("files"))
    return hashed.select("id", F.explode("files").alias("file"))
