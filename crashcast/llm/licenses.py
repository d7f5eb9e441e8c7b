"""License scanning: detect notices in documents by patience alignment against templates.

Words that occur exactly once in both the text and the template are anchors. The longest increasing subsequence of
anchors is kept, and the gaps between them are aligned the same way, since a word may be unique within a gap. A notice's
coverage is the fraction of the template's words that were aligned.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, zeroifnull

from crashcast.llm.batches import map_texts
from crashcast.llm.corpus import texts
from crashcast.llm.license_templates import TEMPLATES, LicenseTemplate
from crashcast.llm.words import Words, letters_and_digits
from crashcast.workspace import ensure_min_partitions

NOTICES_TYPE = "array<struct<license: string, coverage: double, n_aligned: int, start: long, `end`: long>>"

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Find a gap's increasing anchors. If no shared word is unique, pair the rarest one's occurrences in order."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique = {
        word: pos
        for pos, word in enumerate(template)
        if template_counts[word] == text_counts[word] == 1
    }
    if unique:
        return longest_increasing_subsequence(
            [(pos, unique[word]) for pos, word in enumerate(text) if word in unique]
        )
    shared = [word for word in template_counts if word in text_counts]
    if not shared:
        return []
    rarest = min(shared, key=lambda word: text_counts[word] + template_counts[word])
    return list(
        zip(
            *(
                [pos for pos, word in enumerate(sequence) if word == rarest]
                for sequence in (text, template)
            )
        )
    )


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return position pairs of matching words, increasing in both sequences. Words next to an anchor match first."""
    aligned = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (i, j), (i_end, j_end) = gaps.pop()
        while 0 <= i < i_end - 1 and j < j_end - 1 and text[i + 1] == template[j + 1]:
            i, j = i + 1, j + 1
            aligned.append((i, j))
        while (
            i + 1 < i_end < len(text)
            and j + 1 < j_end
            and text[i_end - 1] == template[j_end - 1]
        ):
            i_end, j_end = i_end - 1, j_end - 1
            aligned.append((i_end, j_end))
        if i + 1 < i_end and j + 1 < j_end:
            offsets = _find_anchors(text[i + 1 : i_end], template[j + 1 : j_end])
            anchors = [
                (i + 1 + text_offset, j + 1 + template_offset)
                for text_offset, template_offset in offsets
            ]
            aligned += anchors
            gaps += pairwise([(i, j), *anchors, (i_end, j_end)]) if anchors else []
    return sorted(aligned)


def _tokenize(values: pa.Array) -> Words:
    return Words(values, lower=True, in_word=letters_and_digits)


class _LicenseScanner:
    """Match batches of texts against license templates, with words encoded as ids in a shared vocabulary."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, max_gap: int
    ):
        hashes = [
            _tokenize(pa.array([template.text])).hashes() for template in templates
        ]
        if not templates or not all(map(len, hashes)) or not 0 < min_coverage <= 1:
            raise ValueError(
                "A scan needs templates that have words, and a coverage above 0 and up to 1"
            )
        self.vocabulary = pd.Index(np.unique(np.concatenate(hashes)))
        self.licenses = [template.license for template in templates]
        self.words = [
            self.vocabulary.get_indexer(word_hashes) for word_hashes in hashes
        ]
        self.counts = [
            np.bincount(word_ids, minlength=len(self.vocabulary))
            for word_ids in self.words
        ]
        self.required = [
            set(self.vocabulary.get_indexer(_tokenize(pa.array([t.required])).hashes()))
            for t in templates
        ]
        self.min_coverage = min_coverage
        self.max_gap = max_gap

    def _close_runs(
        self, positions: np.ndarray, template_length: int
    ) -> list[np.ndarray]:
        """Split positions at gaps wider than ``max_gap`` and return the runs long enough to reach ``min_coverage``."""
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(np.diff(positions) > self.max_gap + 1) + 1,
                [len(positions)],
            ]
        )
        valid_runs = np.flatnonzero(
            np.diff(bounds) / template_length >= self.min_coverage
        )
        return [positions[bounds[run] : bounds[run + 1]] for run in valid_runs]

    def _alignments(self, text: np.ndarray, template_id: int) -> Iterator[list[int]]:
        """Yield the aligned text positions for each match of one template."""
        template_words = self.words[template_id].tolist()
        counts = self.counts[template_id]
        for region in self._close_runs(
            np.flatnonzero((text >= 0) & (counts[text] > 0)), len(template_words)
        ):
            overlap = np.minimum(
                np.bincount(text[region], minlength=len(counts)), counts
            ).sum()
            if overlap / len(template_words) >= self.min_coverage:
                pairs = patience_alignment(text[region].tolist(), template_words)
                for aligned in self._close_runs(
                    region[[pos for pos, _ in pairs]], len(template_words)
                ):
                    if self.required[template_id] <= set(text[aligned]):
                        yield aligned.tolist()

    def _notices(
        self, words: Words, word_ids: np.ndarray, row: int, template_ids: list[int]
    ) -> list[dict]:
        """Return a text's notices, best match first. When matches overlap, keep only the best."""
        word_offset = words.offsets[row]
        byte_offset = words.bounds[row]
        text = word_ids[word_offset : words.offsets[row + 1]]
        matches = [
            (template_id, aligned)
            for template_id in template_ids
            for aligned in self._alignments(text, template_id)
        ]
        matches.sort(
            key=lambda match: (
                len(self.words[match[0]]) - 2 * len(match[1]),
                match[1][0],
            )
        )
        notices = []
        is_covered = np.zeros(len(text), bool)
        for template_id, aligned in matches:
            if not is_covered[aligned[0] : aligned[-1] + 1].any():
                is_covered[aligned[0] : aligned[-1] + 1] = True
                notices.append(
                    {
                        "license": self.licenses[template_id],
                        "coverage": len(aligned) / len(self.words[template_id]),
                        "n_aligned": len(aligned),
                        "start": words.starts[word_offset + aligned[0]] - byte_offset,
                        "end": words.ends[word_offset + aligned[-1]] - byte_offset,
                    }
                )
        return notices

    def __call__(self, batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        word_ids = self.vocabulary.get_indexer(words.hashes())
        is_known = word_ids >= 0
        keys, term_counts = np.unique(
            words.owners()[is_known] * len(self.vocabulary) + word_ids[is_known],
            return_counts=True,
        )
        rows, term_ids = np.divmod(keys, len(self.vocabulary))
        # Word overlap is an upper bound on coverage, so this prefilter prunes most texts with no false negatives.
        candidates = [[] for _ in range(len(batch))]
        for template_id, counts in enumerate(self.counts):
            overlap = np.bincount(
                rows, np.minimum(term_counts, counts[term_ids]), len(batch)
            )
            for row in np.flatnonzero(overlap / counts.sum() >= self.min_coverage):
                candidates[row].append(template_id)
        notices = [
            template_ids and self._notices(words, word_ids, row, template_ids)
            for row, template_ids in enumerate(candidates)
        ]
        return {"doc_id": batch["doc_id"], "notices": notices}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    max_gap: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, all ``notices`` in its full text, and the best one's ``license`` and ``coverage``.

    Words are runs of letters and digits, with A to Z lowercased. A notice must align at least ``min_coverage`` of a
    template, with at most ``max_gap`` other words between consecutive aligned words. ``start`` and ``end`` are UTF-8
    byte offsets, and back-to-back repeats of a notice count once. Notices are ranked by aligned words minus missed
    words, with ties broken by position in the text and then by order in ``templates``.

    A text without a notice, including a null or empty text, has a null license and coverage 0. Null ids and duplicate
    rows pass through, empty input produces empty output, and other columns are ignored.
    """
    scanner = _LicenseScanner(templates, min_coverage, max_gap)
    best = get("notices", 0)
    return map_texts(
        ensure_min_partitions(texts(docs)),
        scanner,
        f"doc_id long, notices {NOTICES_TYPE}",
    ).select(
        "doc_id",
        best["license"].alias("license"),
        zeroifnull(best["coverage"]).alias("coverage"),
        "notices",
    )
