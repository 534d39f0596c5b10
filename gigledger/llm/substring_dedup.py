"""Word-level exact substring deduplication across documents, using suffix automata.

Shared passages are grouped into reference shards by the first document that contains them (see
``passages``). Later documents are streamed through the shard's suffix automaton to compute their
matching statistics: for each word, the length of the longest match in the shard that ends there.
Maximal spans whose match length reaches the threshold are removed.

Automata for the hottest shards are broadcast, up to a size limit, so documents are matched against
them without a shuffle. Total shard size grows with the corpus, so each remaining shard is shuffled
only to the tasks that process its documents, and its automaton is built there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.llm.batches import LazyBroadcast, find_group_starts, map_chunks
from gigledger.llm.passages import (
    MATCH_SCHEMA,
    PACK_KEYS,
    PACK_BYTES,
    SlidingWindows,
    compare_in_packs,
    build_match_columns,
    remove_duplicate_spans,
)
from gigledger.llm.units import Words

MIN_WORDS = 50
BROADCAST_BYTES = 256 << 10
BROADCAST_SHARDS = 512

# An automaton with this many states uses about 40 MB; larger packs are split across automata.
MAX_STATES = 120_000


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_words``, the removed ``spans`` (zero-based
    word offsets, ``[start, stop)``) and the remaining ``text`` with its whitespace preserved. Words
    are compared without normalisation and always against the original input. ``broadcast_bytes``
    and ``pack_bytes`` affect only the execution plan.

    Null text is treated as empty. Repeats within a document are kept, including across rows that
    share a ``doc_id``, so duplicate rows get identical results. Rows with a null id are neither
    compared nor modified. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    windows = SlidingWindows(Words, min_words)

    def find_matches(regions: DataFrame) -> DataFrame:
        automata = _build_hot_shard_automata(regions, broadcast_bytes)
        is_broadcast = F.col("owner").isin(list(automata))
        automata_bc = LazyBroadcast(regions.sparkSession, automata)

        def match_batch(batch: pa.RecordBatch) -> list:
            rows = zip(batch["owner"].to_pylist(), batch["text"].to_pylist())
            masks = [
                automata_bc.value[owner].holds(text.split(), min_words)
                for owner, text in rows
            ]
            return build_match_columns(
                batch, windows, np.concatenate(masks), partial_view=True
            )

        broadcast_matches = map_chunks(
            regions.filter(is_broadcast).filter("doc_id != owner"),
            match_batch,
            MATCH_SCHEMA,
        )
        match_fn = partial(_match_packs, min_words)
        shuffled_matches = compare_in_packs(
            regions.filter(~is_broadcast), windows, match_fn, pack_bytes
        )
        return broadcast_matches.union(shuffled_matches)

    return remove_duplicate_spans(docs, windows, find_matches).selectExpr(
        "doc_id", "size AS n_words", "spans", "CAST(text AS string) AS text"
    )


class SuffixAutomaton:
    """Word-level suffix automaton that recognises every substring of the added passages."""

    def __init__(self) -> None:
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.longest = [0]
        self._last = 0

    def add(self, words: Iterable[bytes]) -> None:
        transitions = self.moves
        link = self.link
        max_len = self.longest
        last = self._last
        # Words are never empty, so the empty string is a safe separator between passages.
        for word in (*words, b""):
            new_state = len(link)
            transitions.append({})
            link.append(0)
            max_len.append(max_len[last] + 1)
            state, last = last, new_state
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = link[state]
            if state < 0:
                continue
            target = link[new_state] = transitions[state][word]
            if max_len[target] > max_len[state] + 1:
                transitions.append(transitions[target].copy())
                link.append(link[target])
                max_len.append(max_len[state] + 1)
                clone = link[target] = link[new_state] = new_state + 1
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        self._last = last

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        transitions = self.moves
        link = self.link
        max_len = self.longest
        state, length, lengths = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = max_len[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            lengths.append(length)
        return lengths

    def holds(self, words: Sequence[bytes], length: int) -> np.ndarray:
        """Return a mask of the positions where a match of ``length`` words starts."""
        return np.roll(np.array(self.matching_statistics(words)) >= length, 1 - length)


def _build_hot_shard_automata(
    regions: DataFrame, max_bytes: int
) -> dict[int, SuffixAutomaton]:
    """Build automata by owner for up to ``BROADCAST_SHARDS`` shards, within ``max_bytes`` of text."""
    shards = (
        regions.groupBy("owner")
        .agg(
            F.expr("sum(length(text)) FILTER (WHERE doc_id = owner) AS size"),
            F.expr("sum(length(text)) FILTER (WHERE doc_id != owner) AS demand"),
        )
        .filter(F.col("demand").isNotNull() & (F.col("size") <= max_bytes))
        .orderBy(F.expr("size / demand"), "owner")
        .take(BROADCAST_SHARDS)
    )
    cumulative_sizes = accumulate(shard.size for shard in shards)
    owners = [
        shard.owner
        for shard, total in zip(shards, cumulative_sizes)
        if total <= max_bytes
    ]
    automata = defaultdict(SuffixAutomaton)
    for region in (
        regions.filter(F.col("owner").isin(owners)).filter("doc_id = owner").collect()
    ):
        automata[region.owner].add(bytes(region.text).split())
    return dict(automata)


def _match_packs(length: int, packs: pa.RecordBatch) -> np.ndarray:
    doc_ids = packs["doc_id"].to_pylist()
    regions = [text.split() for text in packs["text"].to_pylist()]
    is_duplicate = [np.zeros(len(words), bool) for words in regions]

    def mark_duplicates(automaton: SuffixAutomaton, rows: Iterable[int]) -> None:
        if len(automaton.link) > 1:
            for row in rows:
                is_duplicate[row] |= automaton.holds(regions[row], length)

    for pack_start, pack_end in pairwise(
        [*find_group_starts(packs, PACK_KEYS), len(packs)]
    ):
        automaton = SuffixAutomaton()
        for _, group in groupby(range(pack_start, pack_end), doc_ids.__getitem__):
            rows = list(group)
            mark_duplicates(automaton, rows)
            later_rows = range(rows[-1] + 1, pack_end)
            # Index this document's unmatched spans so later documents can match against them.
            for row in rows if later_rows else ():
                for start, stop in _find_unmatched_runs(
                    is_duplicate[row][: 1 - length]
                ):
                    automaton.add(regions[row][start : stop + length - 1])
                    if len(automaton.link) > MAX_STATES:
                        mark_duplicates(automaton, later_rows)
                        automaton = SuffixAutomaton()
    return np.concatenate(is_duplicate)


def _find_unmatched_runs(is_duplicate: np.ndarray) -> list[list[int]]:
    """Return the start and stop offsets of each run of non-duplicate windows."""
    padded = np.concatenate([[True], is_duplicate, [True]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
