"""Byte-level BPE encoding and decoding with an automaton compiled from a tokenizer's merges.

The automaton reads tokens. After a token it knows which tokens may follow so that the sequence is
what applying the merges in order would give. It starts with the 256 single bytes, each of which may
follow every other, and is then extended by one small gadget per merge (a, b) -> c:

* c may stand wherever a may stand, and be followed by whatever may follow b;
* b may no longer follow a, because that pair now always becomes c.

Exactly one path through the automaton spells a given word, and its tokens are the encoding. Tokens
that share their successors share a state, and tokens that share their predecessors share a column
of the transition table, which keeps the table at a few megabytes for 50,000 merges.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gapmap.llm.pieces import PieceStore, slices, take_ids

#: Pieces of text that each worker knows the ids of at most, before it starts afresh.
KNOWN_PIECES = 1_000_000

#: Texts are encoded in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 8 << 20

#: How byte-level tokenizers split text into words before merging.
WORD_PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: visible bytes stand for
    themselves, the others for the characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Encodes words by walking the token automaton; see the module's description."""

    def __init__(self, definition: str) -> None:
        """`definition` is the JSON text of a tokenizer file with a byte-level BPE model."""
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are supported")
        letters = _byte_letters()
        vocab = model["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: content.encode() for content, i in self.added.items()}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._compile([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], [vocab[c] for c in letters])

    def _compile(self, merges: list[tuple[int, int, int]], single: list[int]) -> None:
        n = max(self.labels) + 1
        table = np.zeros((1024, 128), dtype=np.uint8)  # eight columns to a byte
        table[0, 0] = 1
        state, column = np.full(n, -1, np.int32), np.full(n, -1, np.int32)
        state[single] = column[single] = 0
        sharing = {"state": {0: len(single)}, "column": {0: len(single)}}

        def own(kind: str, of: np.ndarray, token: int, copy) -> None:
            """Gives the token a state or column of its own."""
            shared, count = int(of[token]), sharing[kind]
            if count[shared] > 1:
                count[shared] -= 1
                of[token] = new = len(count)
                count[new] = 1
                copy(shared, new)

        def copy_row(old: int, new: int) -> None:
            nonlocal table
            if new == len(table):
                table = np.pad(table, ((0, new // 2), (0, 0)))
            table[new] = table[old]

        def copy_column(old: int, new: int) -> None:
            nonlocal table
            if new == 8 * table.shape[1]:
                table = np.pad(table, ((0, 0), (0, new // 16)))
            table[:, new >> 3] |= (table[:, old >> 3] >> (old & 7) & 1) << (new & 7)

        def allowed(a: int, b: int) -> bool:
            return bool(table[state[a], column[b] >> 3] >> (column[b] & 7) & 1)

        def forbid(a: int, b: int) -> None:
            table[state[a], column[b] >> 3] &= 255 - (1 << (column[b] & 7))

        for a, b, c in merges:
            if state[a] < 0 or state[b] < 0 or not allowed(a, b):
                continue  # the pair never comes up, so neither does its token
            state[c], column[c] = state[b], column[a]
            sharing["state"][int(state[c])] += 1
            sharing["column"][int(column[c])] += 1
            own("state", state, a, copy_row)
            own("column", column, b, copy_column)
            forbid(a, b)
            if a == b:  # of three in a row the first two merge, so a never precedes its own double
                own("column", column, c, copy_column)
                forbid(a, c)
        rows, columns = len(sharing["state"]), len(sharing["column"])
        self.table = [row.tobytes() for row in table[:rows, : -(-columns // 8)]]
        self.state, self.column = state.tolist(), column.tolist()
        added = set(self.added.values())
        self.tokens = {label: i for i, label in self.labels.items() if i not in added and self.state[i] >= 0}
        # beginnings of tokens that are no tokens themselves are marked -1, so that a search knows when to stop
        starts = {label[:k] for label in self.tokens for k in range(1, len(label))}
        self.tree = dict.fromkeys(starts, -1) | self.tokens

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of the one path that spells the word; longer tokens are tried first."""
        tree, columns = self.tree, self.column
        path: list[int] = []
        ends: list[int] = []
        dead: set[tuple[int, int]] = set()
        at, row = 0, None
        while at < len(word):
            best = -1
            for end in range(at + 1, len(word) + 1):
                token = tree.get(word[at:end])
                if token is None:
                    break
                if token < 0 or dead and (end, token) in dead:
                    continue
                column = columns[token]
                if row is None or row[column >> 3] >> (column & 7) & 1:
                    best, reach = token, end
            if best >= 0:
                path.append(best)
                ends.append(reach)
            else:
                dead.add((ends.pop(), path.pop()))
            at = ends[-1] if ends else 0
            row = self.table[self.state[path[-1]]] if path else None
        return path

    def encode_words(self, text: str) -> bytes:
        """The tokens of all words of a text without added tokens, as consecutive 32-bit integers."""
        words = WORD_PATTERN.findall(text)
        known = {word: array("i", self.encode_word(word.encode())).tobytes() for word in set(words)}
        return b"".join(map(known.__getitem__, words))


class Encoder:
    """Encodes whole texts, remembering the chunks between spaces it has met."""

    #: Marks that are words of their own after one of these letters and digits.
    MARKS, LETTERS = "!#$%&*,.:;?|", "0-9A-Za-zÀ-ÖØ-öø-ÿ"

    #: A space beside other white space, or at the end: it may not begin a word.
    LOOSE_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}] | [\s\v\x1c-\x1f\x{85}\p{Z}]| $"

    def __init__(self, automaton: TokenAutomaton) -> None:
        self.automaton = automaton
        self.labels = [automaton.labels.get(i, b"") for i in range(max(automaton.labels) + 1)]
        contents = sorted(automaton.added, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, contents)) + ")") if contents else None
        # the store must not refer back to the encoder, whose memory would then outlast its last use
        self.store = PieceStore(lambda pieces: list(map(automaton.encode_words, pieces)), KNOWN_PIECES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last one's end)."""
        texts = texts.fill_null("").cast(pa.large_string())
        apart = pc.match_substring_regex(texts, self.LOOSE_SPACE)
        for content in self.automaton.added:
            apart = pc.or_(apart, pc.match_substring(texts, content))
        ids, bounds = self._encode_chunks(texts.filter(pc.invert(apart)))
        if not pc.any(apart).as_py():
            return ids, bounds
        rows = [np.frombuffer(self._encode_whole(t), dtype=np.int32) for t in texts.filter(apart).to_pylist()]
        bounds = np.concatenate([bounds, bounds[-1] + np.cumsum([len(r) for r in rows])])
        last = apart.to_numpy(zero_copy_only=False)
        return take_ids(np.concatenate([ids, *rows]), bounds, np.argsort(np.argsort(last, kind="stable")))

    def _encode_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A single space always begins a word, so the chunks after single spaces can be encoded alone."""
        chunks = pc.split_pattern(texts, " ")
        starts = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        coded, first = chunks.flatten().dictionary_encode(), chunks.flatten().take(pa.array(starts[:-1])).dictionary_encode()
        which = coded.indices.to_numpy().copy()
        which[starts[:-1]] = len(coded.dictionary) + first.indices.to_numpy()
        spaced = pc.utf8_replace_slice(coded.dictionary, 0, 0, " ")
        distinct = pa.concat_arrays([spaced, first.dictionary])
        stems = pc.utf8_rtrim(distinct, characters=self.MARKS)
        lettered = pc.match_substring_regex(stems, f"[{self.LETTERS}]$")
        marks = pc.if_else(lettered, pc.replace_substring_regex(distinct, f"(?s)^.*[^{self.MARKS}]", ""), "")
        pieces = pa.concat_arrays([pc.if_else(lettered, stems, distinct), marks]).dictionary_encode()
        stems_then_marks = self.store.find(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, bounds = self.store.spell(stems_then_marks.reshape(2, -1).T.ravel())
        ids, bounds = take_ids(ids, bounds[::2], which)
        return ids, bounds[starts]

    def _encode_whole(self, text: str) -> bytes:
        """The ids of one text, which may hold added tokens, as consecutive 32-bit integers."""
        parts = self.added.split(text) if self.added else [text]
        return b"".join(array("i", [self.automaton.added[p]]).tobytes() if i % 2 else self.automaton.encode_words(p) for i, p in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        """Joins what the tokens spell; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class SharedEncoder:
    """A tokenizer definition that every Python worker compiles once, when it first needs it."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.encoder: Encoder | None = None

    def get(self) -> Encoder:
        if self.encoder is None:
            self.encoder = Encoder(TokenAutomaton(self.definition))
        return self.encoder


def load_automaton(spark: SparkSession, tokenizer_file: str):
    """Reads the tokenizer file in this process and hands it to all workers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(SharedEncoder(file.read()))


def encode_text(text: Column, automaton) -> Column:
    """Token ids of each whole text (array<int>), as the tokenizer gives without added start or end tokens.

    `automaton` comes from `load_automaton`. A null text counts as empty and has no ids. Added tokens
    written in a text, such as an end-of-text mark, become their own id.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = automaton.value.get()  # one per Python worker, whose tasks share the words it has met
        parts = [encoder.encode(texts.slice(at, many)) for at, many in slices(texts, SLICE_BYTES)]
        sizes = np.concatenate([np.zeros(1, dtype=np.int64), *(np.diff(bounds) for _, bounds in parts)])
        values = np.concatenate([np.zeros(0, dtype=np.int32), *(ids for ids, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(values))

    return encode(text)


def decode_ids(ids: Column, automaton) -> Column:
    """The text that token ids spell, added tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        values, bounds = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        decode_one = automaton.value.get().decode
        texts = (decode_one(values[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:]))
        return pa.array(texts, pa.string())

    return decode(ids)
