"""Sequence packing: every token in its place, and few sequences. All texts are made up."""

import os

import numpy as np
import pytest

from gapmap.llm import packing
from tests.llm.test_corpus import ODD_TEXTS, TOKENIZERS, prose, table


def placed(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """(sequence, offset, length) of every piece, from the runs of a plan."""
    runs, out = packing.plan_sequences(counts), []
    for k, (length, rank, sequence, each, offset) in enumerate(runs):
        more = k + 1 < len(runs) and runs[k + 1][0] == length
        for i in range((runs[k + 1][1] if more else counts[length]) - rank):
            out.append((int(sequence + i // each), int(offset + i % each * length), int(length)))
    return sorted(out)


@pytest.mark.parametrize(
    "lengths, capacity, most",
    [
        ([], 2048, 0),
        ([5], 2048, 1),
        ([2048] * 7, 2048, 7),
        ([700] * 1000, 2048, 500),
        (np.random.default_rng(1).integers(1, 2049, 5000), 2048, 2540),
        (np.random.default_rng(2).integers(600, 1100, 20000), 2048, 9000),  # plain best fit takes over 9100
        (np.random.default_rng(3).integers(1, 11, 200), 10, 117),
    ],
)
def test_plans_leave_no_gap_and_no_piece(lengths, capacity, most):
    counts = np.bincount(np.asarray(lengths, dtype=int), minlength=capacity + 1)
    pieces = placed(counts)
    assert sorted(length for _, _, length in pieces) == sorted(lengths)
    sequence = used = -1
    for at, offset, length in pieces:
        if at != sequence:
            assert (at, offset) == (sequence + 1, 0)
            sequence, used = at, 0
        assert offset == used
        used += length
        assert used <= capacity
    assert sequence + 1 <= most


def test_packed_texts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, *(prose(i, 1 + 7 * i) for i in range(60))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")]
    pieces = packing.write_pieces(table(spark, rows, "doc_id long, text string, block string"), path, 0, 64)
    packed = packing.pack_pieces(pieces, 64).cache()
    library, whole = Tokenizer.from_file(path), {}
    for row in packed.collect():
        assert row["start"] == 64 * row["piece"] and row["length"] == len(row["token_ids"])
        whole.setdefault(row["doc_id"], []).append((row["start"], row["token_ids"]))
    for doc_id, text, _ in rows[:-1]:
        ids = [i for start in sorted({s for s, _ in whole[doc_id]}) for s, part in whole[doc_id][: None if doc_id != 3 else 1] if s == start for i in part]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = {r["sequence_id"]: r["token_ids"] for r in packing.join_sequences(packed).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    for row in packed.collect():
        assert sequences[row["sequence_id"]][row["offset"] :][: row["length"]] == row["token_ids"]
    tokens = sum(len(s) for s in sequences.values())
    assert tokens == sum(r["length"] for r in packed.collect()) and len(sequences) <= tokens / 64 * 1.03 + 1


def test_no_texts(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.write_pieces(spark.createDataFrame([], "doc_id long, text string"), path, 0, 64)
    assert packing.pack_pieces(pieces, 64).count() == 0
