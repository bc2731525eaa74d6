"""Tokens of whole Arrow text columns, as the tokenizers library gives them for a vocabulary file.

The library's own byte-pair encoder takes most of a corpus job's time.  Two kinds of files say the same as a table
of byte strings and ranks, which tiktoken applies several times as fast: byte-level BPE, and byte-level BPE of
lower-case words with a word end.  For the latter, the byte END stands for the word end and follows each word.  Texts
that this can't express, and all other kinds of files, go to the library.

A long text is cut at single spaces between other characters, which no token crosses.
"""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
#: Characters from which a text is encoded in parts.
LONG = 4 << 20
END = "\x01"

# Splits of the two kinds of files.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

_PLACE = re.compile(r"(?<=\S) (?=\S)")
# White space, printable ASCII, Latin letters with one lower-case letter each, dashes, quotation marks, dots and the euro sign.
_LATIN = r"^[\t\n\r -~\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{148}\x{14a}-\x{17e}\x{2010}-\x{2027}\x{20ac}]*$"
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[9, 10, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[97:123] = _KIND[0xC3:0xC6] = _LETTER


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it is visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _with_word_ends(texts: pa.Array) -> list[str]:
    """Lower-case texts of _LATIN characters with END after each word, digit, run of signs and contraction."""
    texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    if not len(data):
        return [""] * len(texts)
    cuts = offsets - offsets[0]
    kind = _KIND[data]
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    for _ in range(2):  # the later bytes of a character are of its kind
        kind[inner] = kind[inner - 1]
    ends = np.empty(len(data), bool)
    np.not_equal(kind[:-1], kind[1:], out=ends[:-1])
    ends |= kind == _DIGIT
    ends[cuts[1:][cuts[1:] > 0] - 1] = True
    ends &= kind != _SPACE
    ends[:-1][(data[1:] & 0xC0) == 0x80] = False
    marks = np.flatnonzero(data == 39)
    rest = cuts[np.searchsorted(cuts, marks, "right")] - marks - 1  # bytes of the text after the mark
    first = np.isin(marks, cuts) | (kind[marks - 1] != _OTHER)
    after, later = (data[np.minimum(marks + k, len(data) - 1)] for k in (1, 2))
    short = first & (rest >= 1) & np.isin(after, np.frombuffer(b"stmd", np.uint8))
    pairs = after.astype(np.uint16) << 8 | later
    long = first & (rest >= 2) & np.isin(pairs, [a << 8 | b for a, b in (b"re", b"ve", b"ll")])
    ends[marks[short | long]] = False
    ends[marks[short] + 1] = ends[marks[long] + 2] = True
    at = np.flatnonzero(ends)
    marked = np.repeat(data, ends + np.uint8(1))
    marked[at + np.arange(1, len(at) + 1)] = ord(END)
    cuts = cuts + np.searchsorted(at, cuts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(marked)).to_pylist()


class Encoder:
    """Encodes with a file of the tokenizers library, without special tokens around a text; those inside a text count."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # white space inside added tokens would let them reach over a cut
        assert not any(re.search(r"\s", t) for t in added), "added tokens with white space are not supported"
        self.added = "|".join(map(re.escape, added))
        with open(tokenizer_file, encoding="utf-8") as f:
            self._load(json.load(f))

    def _load(self, file: dict) -> None:
        """Set `table`, the tiktoken encoding of the file, and `ends_words`; no table if the file is of another kind."""
        import tiktoken

        model, normal = file["model"], file["normalizer"] or {}
        self.table, self.ends_words = None, model.get("end_of_word_suffix") == WORD_END
        steps = [s["type"] for s in normal.get("normalizers", [])]
        splits = file["pre_tokenizer"] or {}
        if self.ends_words:
            same = steps == ["NFC", "Replace", "Lowercase"] and splits["pretokenizers"][0].get("pattern") == {"Regex": WORD_SPLIT}
        else:
            same = not normal and splits == BYTE_LEVEL and not model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not same:
            return
        values, special = _byte_values(), {t["content"]: t["id"] for t in file["added_tokens"]}

        def raw(token: str) -> bytes:
            end = self.ends_words and token.endswith(WORD_END)
            return bytes(values[c] for c in token[: -len(WORD_END) if end else None]) + END.encode() * end

        # ids ascend in the order of merges in both kinds of files, so they are ranks as well
        ranks = {raw(t): i for t, i in model["vocab"].items() if t not in special}
        pattern = rf"[^\s{END}]+{END}" if self.ends_words else PIECES
        self.table = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={} if self.ends_words else special)

    def _by_library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _each(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.table is None:
            return self._by_library(texts.to_pylist())
        if not self.ends_words:
            return [self.table.encode_to_numpy(t, allowed_special="all") for t in texts.to_pylist()]
        fits = pc.match_substring_regex(texts, _LATIN)
        if self.added:
            fits = pc.and_not(fits, pc.match_substring_regex(texts, self.added))
        found = [self.table.encode_to_numpy(t, disallowed_special=()) for t in _with_word_ends(texts.filter(fits))]
        if len(found) == len(texts):
            return found
        fast, slow = iter(found), iter(self._by_library(texts.filter(pc.invert(fits)).to_pylist()))
        return [next(fast if f else slow) for f in fits.to_pylist()]

    def _parts(self, text: str) -> Iterator[np.ndarray]:
        """Token ids of the parts of a long text."""
        at = 0
        while at < len(text):
            place = _PLACE.search(text, at + LONG)
            end = place.start() if place else len(text)
            yield from self._each(pa.array([text[at:end]], pa.large_string()))
            at = end

    def _encoded(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("").cast(pa.large_string())
        if len(texts) == 1 and pc.binary_length(texts[0]).as_py() > LONG:
            return [np.concatenate([*self._parts(texts[0].as_py())])]
        return self._each(texts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null texts have none."""
        return np.array([len(ids) for ids in self._encoded(texts)], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and where each text's begin."""
        ids = self._encoded(texts)
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_file: str) -> Encoder:
    """This process's encoder for a file; tasks that run one after another share it."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]
