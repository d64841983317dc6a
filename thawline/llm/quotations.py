"""Reconstruct email or forum threads using only quoted text.

Each message is split into its own text and its quotations by quote level. A reply repeats its source one level deeper,
including the source's own quotations, so the parent is the earlier message that best matches level by level.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from thawline.llm import arrays
from thawline.llm.frames import (
    deduplicate_by_key,
    aggregate_preceding_rows,
    checkpoint_to_scratch,
)

_QUOTE_PREFIX = re.compile(r"[ \t]*>[ \t>]*|")
_ORIGINAL_MESSAGE_SEPARATOR = re.compile(r"-{2,} ?original message ?-{2,}\s*", re.I)
# Attribution lines that email clients put before a quotation, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(wrote|writes|schrieb\b.{0,200}|a écrit|escribió) ?:\Z", re.I
)
_SENTENCE_END = re.compile(r"[.!?] ")
_MIN_SENTENCE_LENGTH = 20
_ORDER_COLUMNS = ["sent_at", "message_id"]
_PASSAGE_FIELDS = {"passage": pa.int64(), "level": pa.int64(), "weight": pa.int64()}
_PASSAGE_KEYS = ["passage", "level"]
# A quotation is all of a message's text at level ``quoted_at`` or deeper.
_QUOTATION_KEYS = ["message_id", "quoted_at"]
# Passages found in more messages than this are looked up by message group (``kind``). Affects performance only.
_COMMON_PASSAGE_THRESHOLD = 16


def split_by_quote_level(text: str) -> list[tuple[int, str]]:
    """Split text into blocks of lines with the same quote level, stripping quote prefixes and attribution lines."""
    lines, n_separators = [], 0
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = _QUOTE_PREFIX.match(line)[0]
        if _ORIGINAL_MESSAGE_SEPARATOR.fullmatch(line):
            n_separators += 1
        else:
            lines.append((n_separators + prefix.count(">"), line[len(prefix) :]))
    blocks = []
    for level, block in itertools.groupby(lines, key=lambda line: line[0]):
        if blocks and blocks[-1][0] < level:
            preceding_text, _, last_line = blocks[-1][1].rpartition("\n")
            if _ATTRIBUTION.search(last_line):
                blocks[-1] = blocks[-1][0], preceding_text.rstrip()
        blocks.append((level, "\n".join(body for _, body in block).strip()))
    return [block for block in blocks if block[1]]


def _passages(block: str) -> set[str]:
    """Return the normalized block and its longer sentences, so that rewrapped or trimmed quotations still match."""
    sentences = _SENTENCE_END.split(
        " ".join(unicodedata.normalize("NFKC", block).casefold().split()) + " "
    )
    long_sentences = (
        sentence
        for sentence in map(str.strip, sentences)
        if len(sentence) >= _MIN_SENTENCE_LENGTH
    )
    return {" ".join(sentences).strip(), *long_sentences} - {""}


def _parse_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passages_type = pa.list_(pa.struct(_PASSAGE_FIELDS))
    for chunk in arrays.iter_chunks(batches, "text"):
        messages = [
            split_by_quote_level(text or "") for text in chunk["text"].to_pylist()
        ]
        unquoted_texts = [
            "\n".join(block for level, block in blocks if level == 0)
            for blocks in messages
        ]
        passages = [
            {
                (xxh3_64_intdigest(passage.encode()) >> 1, level, len(passage))
                for level, block in blocks
                for passage in _passages(block)
            }
            for blocks in messages
        ]
        unquoted_batch = chunk.drop_columns("text").append_column(
            "text", pa.array(unquoted_texts, pa.string())
        )
        yield unquoted_batch.append_column(
            "passages", pa.array(map(list, passages), passages_type)
        )


class _QuoteSourceIndex:
    """Exact index of quotation sources that avoids joining against every message containing a common passage.

    Messages with the same common passages are grouped into one ``kind``. They tie unless they match on another passage,
    so the latest preceding message represents the group. Joins on a passage use checkpointed tables on both sides, so
    adaptive query execution (AQE) can split skewed partitions.
    """

    def __init__(self, parsed: DataFrame):
        has_quotes = F.exists("passages", lambda passage: passage.level > 0).alias(
            "quotes"
        )
        self._passages = parsed.select(*_ORDER_COLUMNS, F.inline("passages"))
        self._holders = parsed.select(
            F.struct(*_ORDER_COLUMNS).alias("origin"), has_quotes, F.inline("passages")
        ).drop("weight")
        counts = self._holders.groupBy(*_PASSAGE_KEYS).agg(
            F.count("*").alias("n_holders"), F.min("origin").alias("first")
        )
        self._counts = checkpoint_to_scratch(counts, "passage-counts")
        self._is_common = F.col("n_holders") > _COMMON_PASSAGE_THRESHOLD
        common_passages = self._passages.join(
            self._counts.filter(self._is_common), _PASSAGE_KEYS, "left_semi"
        )
        signatures = common_passages.groupBy(*_ORDER_COLUMNS).agg(
            F.sort_array(F.collect_list(F.struct(*_PASSAGE_KEYS))).alias("common")
        )
        self._members = checkpoint_to_scratch(
            signatures.withColumn("kind", F.xxhash64("common")), "kind-members"
        )
        self._kinds = checkpoint_to_scratch(
            self._members.select("kind", F.inline("common")).distinct(), "kinds"
        )

    def _held_earlier(self, passages: DataFrame) -> DataFrame:
        """Shift quoted passages to their source ``level`` and keep those found at that level in an earlier message."""
        shifted = passages.withColumn(
            "level", F.col("level") - F.col("quoted_at")
        ).filter(F.col("level") >= 0)
        return (
            shifted.join(self._counts, _PASSAGE_KEYS)
            .filter(F.col("first") < F.struct(*_ORDER_COLUMNS))
            .drop("first")
        )

    def quotations(self) -> DataFrame:
        """Return the levels at which each message quotes text authored in an earlier message."""
        quoted = self._passages.filter(F.col("level") > 0).withColumn(
            "quoted_at", F.col("level")
        )
        return self._held_earlier(quoted).select(*_QUOTATION_KEYS).distinct()

    def _candidates(self, probes: DataFrame) -> DataFrame:
        """Find all earlier matches for rare passages, and the latest per ``kind`` (as-of join) for common ones."""
        candidates = (
            probes.filter(~self._is_common)
            .join(self._holders, _PASSAGE_KEYS)
            .filter(F.col("origin") < F.struct(*_ORDER_COLUMNS))
        )
        candidates = candidates.select(*_QUOTATION_KEYS, "origin")
        common_probes = probes.filter(self._is_common)
        if not common_probes.isEmpty():
            group_probes = (
                common_probes.join(self._kinds, _PASSAGE_KEYS)
                .select("kind", *_ORDER_COLUMNS, "quoted_at")
                .distinct()
            )
            combined = group_probes.unionByName(
                self._members.drop("common"), allowMissingColumns=True
            )
            combined = combined.withColumn("is_member", F.col("quoted_at").isNull())
            member_key = F.when(F.col("is_member"), F.struct(*_ORDER_COLUMNS))
            with_origin = aggregate_preceding_rows(
                combined,
                ["kind"],
                [*_ORDER_COLUMNS, "is_member"],
                F.max,
                member_key,
                "origin",
            )
            latest_matches = with_origin.filter(
                ~F.col("is_member") & F.col("origin").isNotNull()
            )
            candidates = candidates.union(latest_matches.select(*candidates.columns))
        return candidates.distinct()

    def _scores(self, probes: DataFrame, quoted_passages: DataFrame) -> DataFrame:
        """Score the probes' candidates on all ``quoted_passages``, excluding those that only quote the same text."""
        pairs = self._candidates(probes).join(
            quoted_passages.select(*_QUOTATION_KEYS, *_PASSAGE_KEYS, "weight"),
            _QUOTATION_KEYS,
        )
        matches = pairs.join(self._holders, ["origin", *_PASSAGE_KEYS]).groupBy(
            *_QUOTATION_KEYS, "origin", "quotes"
        )
        is_doubtful = F.col("quotes") & (F.max("level") == 0)
        score = F.struct(
            F.sum("weight").alias("weight"), "origin", is_doubtful.alias("is_doubtful")
        )
        scores = matches.agg(
            score.alias("score"), (F.min("level") == 0).alias("is_writer")
        )
        return (
            scores.filter("is_writer")
            .groupBy(*_QUOTATION_KEYS)
            .agg(F.max("score").alias("score"))
        )

    def originals(self, quotations: DataFrame) -> DataFrame:
        """Return each quotation's best ``score``, flagged as doubtful if its ``origin`` has quotes but none match.

        Messages containing the rarest passage are scored first. The remaining weight (``rest``) is an upper bound for
        a message that first matches on a later passage, so passages whose bound is below the best score are pruned.
        """
        rarest_first = Window.partitionBy(*_QUOTATION_KEYS).orderBy(
            "n_holders", "level", "passage"
        )
        remaining_weight = F.sum("weight").over(
            Window.partitionBy(*_QUOTATION_KEYS)
        ) - F.sum("weight").over(rarest_first)
        rank_columns = {
            "is_rarest": F.row_number().over(rarest_first) == 1,
            "rest": remaining_weight + F.col("weight"),
        }
        quoted_passages = checkpoint_to_scratch(
            self._held_earlier(
                self._passages.join(quotations, "message_id")
            ).withColumns(rank_columns),
            "quoted",
        )
        best_scores = checkpoint_to_scratch(
            self._scores(quoted_passages.filter("is_rarest"), quoted_passages),
            "originals",
        )
        remaining_passages = quoted_passages.filter(~F.col("is_rarest")).join(
            best_scores, _QUOTATION_KEYS, "left"
        )
        probes = checkpoint_to_scratch(
            remaining_passages.filter(
                F.col("rest") >= F.zeroifnull("score.weight")
            ).drop("score"),
            "probes",
        )
        if probes.isEmpty():
            return best_scores
        scores = best_scores.union(self._scores(probes, quoted_passages))
        return checkpoint_to_scratch(
            scores.groupBy(*_QUOTATION_KEYS).agg(F.max("score").alias("score")),
            "originals",
        )


def _find_parent_messages(parsed: DataFrame) -> DataFrame:
    """Find each message's parent from its shallowest matched level, also trying deeper levels if that is doubtful."""
    index = _QuoteSourceIndex(parsed)
    levels = (
        index.quotations()
        .groupBy("message_id")
        .agg(F.sort_array(F.collect_list("quoted_at")).alias("levels"))
    )
    levels = checkpoint_to_scratch(levels, "quoted-levels")
    matches = index.originals(
        levels.select("message_id", F.col("levels")[0].alias("quoted_at"))
    )
    doubtful = levels.join(
        matches.filter("score.is_doubtful"), "message_id", "left_semi"
    )
    deeper_levels = doubtful.select(
        "message_id",
        F.explode(F.slice("levels", 2, F.size("levels"))).alias("quoted_at"),
    )
    if not (
        deeper_levels := checkpoint_to_scratch(deeper_levels, "deeper-levels")
    ).isEmpty():
        matches = matches.union(index.originals(deeper_levels))
    parent_id = F.max_by(
        "score.origin.message_id", F.struct("score.weight", -F.col("quoted_at"))
    )
    return matches.groupBy("message_id").agg(parent_id.alias("parent_id"))


def _resolve_thread_roots(replies: DataFrame) -> DataFrame:
    """Add each message's thread root and ``depth`` by pointer jumping. Terminates because parents precede replies.

    Both sides of the join are checkpointed, so AQE can split the skewed partition of a message with many replies.
    """
    is_root = F.col("parent_id").isNull()
    initial_columns = {
        "ancestor": F.coalesce("parent_id", "message_id"),
        "depth": (~is_root).cast("long"),
        "is_done": is_root,
    }
    state = checkpoint_to_scratch(replies.withColumns(initial_columns), "threads")
    is_done = F.col("is_done")
    while state.filter(~is_done).count():
        ancestors = state.select(
            "message_id", F.struct("ancestor", "depth", "is_done")
        ).toDF("ancestor", "up")
        updates = {
            "ancestor": F.col("up.ancestor"),
            "depth": F.col("depth") + F.col("up.depth"),
        }
        updated = (
            state.filter(~is_done)
            .join(ancestors, "ancestor")
            .withColumns({**updates, "is_done": F.col("up.is_done")})
        )
        state = checkpoint_to_scratch(
            state.filter(is_done).unionByName(updated.drop("up")), "threads"
        )
    return state.drop("is_done").withColumnRenamed("ancestor", "conversation_id")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Reconstruct conversations from messages (``message_id``, ``sent_at``, ``author``, ``text``).

    Returns one row per message: ``conversation_id`` (the root message's id); ``turn`` (zero-based, ordered by depth and
    then time, so a reply follows its parent); ``message_id``, ``parent_id``, ``depth``, ``author`` and the ``text``
    without quotations. A message with no matched quotation starts a new conversation.

    Parent candidates are the earlier messages that authored a passage quoted at the shallowest matched level. Each is
    scored on its overlap with the whole quotation, including nested levels. If the best candidate has quotes but none
    match the nested ones, the true parent may be missing, and a deeper level's source is chosen if it scores higher.

    Null text is treated as empty, null timestamps sort first, and equal timestamps are ordered by id. Score ties go to
    the later message. Rows are deduplicated by ``message_id``.
    """
    messages = deduplicate_by_key(
        messages.select(*_ORDER_COLUMNS, "author", F.col("text").cast("string")),
        "message_id",
        "text",
    )
    parsed_fields = StructType.fromDDL(
        "text string, passages array<struct<passage: long, level: long, weight: long>>"
    )
    parsed = checkpoint_to_scratch(
        messages.mapInArrow(
            _parse_messages, StructType([*messages.drop("text").schema, *parsed_fields])
        ),
        "messages",
    )
    threads = _resolve_thread_roots(
        parsed.select(*_ORDER_COLUMNS).join(
            _find_parent_messages(parsed), "message_id", "left"
        )
    )
    with_turns = aggregate_preceding_rows(
        threads,
        ["conversation_id"],
        ["depth", *_ORDER_COLUMNS],
        F.sum,
        F.lit(1),
        "turn",
    )
    return with_turns.join(
        parsed.select("message_id", "author", "text"), "message_id"
    ).select(
        "conversation_id",
        F.zeroifnull("turn").alias("turn"),
        "message_id",
        "parent_id",
        "depth",
        "author",
        "text",
    )
