"""License detection as an exact set-similarity join, using only DataFrame expressions.

Tokens are word bigrams. Each text is split into blocks that overlap by half and are twice as long as
the longest template, so any copy of a template is fully contained in one block. A block matches if it
contains a given fraction of the template's tokens. The join finds all matches without comparing every
pair (Xiao et al., 2008). With tokens sorted by ascending corpus frequency, it applies:

- prefix filter: the prefixes of the two sets must share a token;
- length filter: the block must have at least as many tokens as the required overlap;
- positional filter: enough of the block's tokens must remain, starting from the first shared token.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from leadlight.functions.columns import collection_literal
from leadlight.llm.corpus import checkpoint_to_storage, texts
from leadlight.llm.license_templates import LICENSE_NOTICES, LICENSE_PHRASES
from leadlight.sources.literals import create_literal_df

LicenseTemplates = Sequence[tuple[str, str]]

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_TOKENS = 200_000


def scan_licenses(
    docs: DataFrame,
    phrases: LicenseTemplates = LICENSE_PHRASES,
    notices: LicenseTemplates = LICENSE_NOTICES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return one row per input row with the licenses named or quoted anywhere in its text.

    Phrases and notices are (label, text) pairs of at least two words; both are used as templates. Matching
    ignores ASCII case, and word offsets are zero-based. The columns are ``doc_id``, ``n_words``, and:

    - ``mentions``: ``word`` and ``label`` of every exact occurrence of a phrase's word sequence;
    - ``matches``: ``word`` (the block's start offset), ``label`` and ``containment`` of every matching block;
    - ``labels``: the sorted distinct labels from both;
    - ``score``: the highest containment of any match, or 0.

    Null or empty text yields zero words and empty arrays. Duplicate rows are reported separately.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"a containment lies above 0 and up to 1, unlike {min_containment}"
        )
    templates = [(label, _split(text)) for label, text in (*phrases, *notices)]
    lengths = [len(words) for _, words in templates]
    if min(lengths, default=0) < 2 or sum(lengths) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"templates need two words each, and at most {MAX_TEMPLATE_TOKENS} words in all"
        )
    token_sets = [
        (label, {" ".join(bigram) for bigram in itertools.pairwise(words)})
        for label, words in templates
    ]

    scanned_df = checkpoint_to_storage(
        _scan(
            texts(docs),
            phrases,
            set().union(*[tokens for _, tokens in token_sets]),
            max(lengths),
        )
    )
    block_matches_df = _containment_join(
        scanned_df.select("row", inline("blocks")), token_sets, min_containment
    )
    doc_matches_df = block_matches_df.groupBy("row").agg(
        collect_list(struct("word", "label", "containment")).alias("matches")
    )
    return (
        scanned_df.join(doc_matches_df, "row", "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            sort_array(coalesce("matches", array())).alias("matches"),
        )
        .withColumn(
            "labels", sort_array(array_union("mentions.label", "matches.label"))
        )
        .withColumn("score", coalesce(array_max("matches.containment"), lit(0.0)))
    )


def _split(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _scan(
    df: DataFrame, phrases: LicenseTemplates, vocabulary: set[str], stride: int
) -> DataFrame:
    """Extract each text's phrase mentions and the template tokens in each of its blocks."""
    words, tokens = col("words"), col("tokens")

    def match_phrase(
        word: Column, position: Column, label: str, phrase: list[str]
    ) -> Column:
        conditions = [
            get(words, position + offset) == expected
            for offset, expected in enumerate(phrase[1:], 1)
        ]
        mention = struct(position.cast("long").alias("word"), lit(label).alias("label"))
        return when(
            functools.reduce(operator.and_, conditions, word == phrase[0]), mention
        )

    def find_mentions(label: str, phrase: list[str]) -> Column:
        phrase_mentions = array_compact(
            transform(
                words,
                lambda word, position: match_phrase(word, position, label, phrase),
            )
        )
        return when(array_contains(words, phrase[0]), phrase_mentions).otherwise(
            array()
        )

    def match_bigram(word: Column, position: Column) -> Column:
        bigram = concat(word, lit(" "), get(words, position + 1))
        first_words, second_words = (
            sorted(set(side)) for side in zip(*map(str.split, vocabulary))
        )
        return when(
            word.isin(first_words)
            & get(words, position + 1).isin(second_words)
            & bigram.isin(sorted(vocabulary)),
            bigram,
        )

    def build_block(start: Column) -> Column:
        block_tokens = array_compact(
            array_distinct(F.slice(tokens, start + 1, 2 * stride))
        )
        return struct(start.cast("long").alias("word"), block_tokens.alias("tokens"))

    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    empty_mentions = array().cast("array<struct<word: long, label: string>>")
    mentions = concat(
        empty_mentions, *[find_mentions(label, _split(text)) for label, text in phrases]
    )
    blocks = transform(
        sequence(lit(0), greatest(size(tokens) - stride - 1, lit(0)), lit(stride)),
        build_block,
    )
    return (
        df.select(
            "doc_id",
            regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "doc_id",
            sort_array(mentions).alias("mentions"),
            transform(words, match_bigram).alias("tokens"),
        )
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size(tokens).cast("long").alias("n_words"),
            "mentions",
            F.filter(blocks, lambda block: size(block["tokens"]) > 0).alias("blocks"),
        )
    )


def _containment_join(
    blocks_df: DataFrame,
    templates: Sequence[tuple[str, set[str]]],
    min_containment: float,
) -> DataFrame:
    """Return the (block, template) pairs where the block has at least ``min_containment`` of the template's tokens."""
    # Blocks contain only template tokens, so the collected counts and the broadcasts below are bounded by template size.
    token_counts = dict(
        blocks_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = set().union(*[tokens for _, tokens in templates])
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: (-token_counts.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(tokens_by_frequency, 1)}

    template_rows, prefix_rows = [], []
    for template_id, (label, tokens) in enumerate(templates):
        sorted_ranks, required_overlap = sorted(
            map(token_ranks.get, tokens), reverse=True
        ), math.ceil(round(min_containment * len(tokens), 9))
        template_rows.append((template_id, label, sorted_ranks))
        prefix_rows += [
            (rank, template_id, required_overlap)
            for rank in sorted_ranks[: len(sorted_ranks) - required_overlap + 1]
        ]
    min_required_overlap = min(
        required_overlap for _, _, required_overlap in prefix_rows
    )
    spark = blocks_df.sparkSession
    prefix_index_df = broadcast(
        create_literal_df(spark, prefix_rows, "token long, template int, needed int")
    )
    templates_df = broadcast(
        create_literal_df(
            spark, template_rows, "template int, label string, wanted array<long>"
        )
    )

    token_order = collection_literal(tokens_by_frequency, "array<string>")
    ranks_rarest_first = sort_array(
        transform("tokens", lambda token: array_position(token_order, token)), asc=False
    )
    block_size = size("tokens")
    shared_tokens = col("shared")
    return (
        blocks_df.filter(block_size >= min_required_overlap)
        .withColumn("tokens", ranks_rarest_first)
        .select(
            "*",
            posexplode(
                F.slice("tokens", 1, block_size - min_required_overlap + 1)
            ).alias("position", "token"),
        )
        .join(prefix_index_df, "token")
        .filter(
            (block_size >= col("needed"))
            & (block_size - col("position") >= col("needed"))
        )
        .join(templates_df, "template")
        .withColumn("shared", array_intersect("tokens", "wanted"))
        # The join emits a pair once per shared prefix token; deduplicate by keeping the row for the rarest token.
        .filter(
            (size(shared_tokens) >= col("needed"))
            & (array_max(shared_tokens) == col("token"))
        )
        .select(
            "row",
            "word",
            "label",
            (size(shared_tokens) / size("wanted")).alias("containment"),
        )
    )
