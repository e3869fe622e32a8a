"""Exact BPE encoding by forced boundaries.

Two neighbouring bytes that occur side by side in no vocabulary token can never
end up in one token.  Where the tokenizer's own word splitting also parts such
a pair, the text can be cut there for certain: the pieces are encoded alone and
their ids concatenated.  Most pieces of a corpus repeat, so each is encoded once
and then looked up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from lanewise.llm.hashing import mixed

#: White space beyond ASCII; its last byte may also end a letter.
WIDE_SPACE = re.compile("[\x85\xa0  -     　]")
ASCII_SPACE = b" \t\n\r\x0b\x0c"
#: Slots for pieces, and ids remembered by one worker before it starts afresh, which bound its memory.
SLOTS, REMEMBERED_IDS = 1 << 21, 1 << 23
#: Bytes of short texts that are looked up together, since array work on one short text is mostly overhead.
TOGETHER = 1 << 16
#: Masks that leave the first n of eight bytes.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of byte-level vocabularies, back to the bytes they stand for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def forced_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """A 256 x 256 table, true where a text is certainly cut between two bytes."""
    inside = np.zeros((256, 256), bool)
    alphabet = byte_alphabet()
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    for token in tokenizer.get_vocab():
        raw = (token.encode() if token in added
               else bytes(alphabet[c] for c in token.removesuffix("</w>") if c in alphabet))
        pairs = np.frombuffer(raw, np.uint8)
        inside[pairs[:-1], pairs[1:]] = True
    cuts = np.zeros((256, 256), bool)
    for x in range(128):
        for y in range(128):
            # White space is never cut off on its right: how a run of it splits depends on what follows.
            if x in ASCII_SPACE:
                continue
            both = chr(x) + chr(y)
            if tokenizer.normalizer is not None:
                both = tokenizer.normalizer.normalize_str(both)
            if len(both) == 2 and not inside[x, y] and not inside[ord(both[0]), ord(both[1])]:
                cuts[x, y] = all(b - a < 2 for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(both))
    for y in ASCII_SPACE:
        cuts[128:, y] = ~inside[128:, y]
    return cuts


def eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from every position of ``data`` on as one number each, zeros after its end."""
    held = data + bytes(8)
    return np.ndarray(len(data) + 1, "<u8", held, strides=(1,))


class FragmentEncoder:
    """Encodes texts exactly as the tokenizer does without its added specials, through forced cuts.

    A piece has one slot, found by a hash, which holds where its ids lie in one long
    array; the latest piece keeps the slot.  What tells pieces apart is their bytes:
    length, first eight and last eight settle those up to sixteen, longer ones are kept whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        cuts = forced_cuts(self.tokenizer)
        self.cuts = cuts.reshape(-1)
        self.ascii_cuts = np.where(np.arange(256)[:, None] < 128, cuts, False).reshape(-1)
        self.ids = np.zeros(REMEMBERED_IDS, np.uint32)
        self.forget()

    def forget(self) -> None:
        self.used = 0
        # Per slot the piece's first and last bytes, its size, and where its ids start and how many they are, in halves.
        self.known = np.zeros((SLOTS, 4), np.int64)
        self.long: dict[int, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text as unsigned 32-bit integers; none for a missing or empty one."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as if it were encoded alone."""
        found = [np.zeros(0, "<u4")] * len(texts)
        group, length = [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            data = text.encode("utf-8", "replace")
            if len(data) > len(text) and WIDE_SPACE.search(text):
                found[i], = self.looked_up([data], self.ascii_cuts)
                continue
            group.append((i, data))
            length += len(data)
            if length >= TOGETHER:
                self.fill(found, group)
                group, length = [], 0
        self.fill(found, group)
        return found

    def fill(self, found: list[np.ndarray], group: list[tuple[int, bytes]]) -> None:
        """Put the ids of numbered texts in their places."""
        if group:
            for (i, _), ids in zip(group, self.looked_up([data for _, data in group], self.cuts)):
                found[i] = ids

    def looked_up(self, texts: list[bytes], table: np.ndarray) -> list[np.ndarray]:
        """The ids of texts that aren't empty, cut at their ends and wherever ``table`` says."""
        data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        codes = np.frombuffer(data, np.uint8)
        cut = table[codes[:-1].astype(np.uint16) << 8 | codes[1:]]
        cut[ends[:-1] - 1] = True
        cuts = np.flatnonzero(cut) + 1
        begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(data)]])
        size, window = end - begin, eight_bytes(data)
        mask = FIRST_BYTES[np.minimum(size, 8)]
        head, tail = window[begin] & mask, window[np.maximum(end - 8, begin)] & mask
        slots = (mixed(head, tail) + size.astype(np.uint64) & np.uint64(SLOTS - 1)).astype(np.int64)
        held = self.known.take(slots, axis=0)
        same = (held[:, 0] == head.view(np.int64)) & (held[:, 1] == tail.view(np.int64)) & (held[:, 2] == size)
        for i in np.flatnonzero(same & (size > 16)).tolist():
            same[i] = self.long[slots[i]] == data[begin[i]:end[i]]
        starts, counts = held[:, 3] >> 32, held[:, 3] & 0xFFFFFFFF
        new = np.flatnonzero(~same)
        if len(new):
            pieces: dict[bytes, int] = {}
            again = np.array([pieces.setdefault(data[a:b], len(pieces)) for a, b in zip(begin[new].tolist(), end[new].tolist())])
            found = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
            sizes = np.array([len(x) for x in found])
            total = int(sizes.sum())
            if self.used + total > len(self.ids):
                if self.used:
                    self.forget()
                    return self.looked_up(texts, table)
                self.ids = np.zeros(2 * total, np.uint32)
            self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
            at = self.used + np.cumsum(sizes) - sizes
            self.used += total
            starts[new], counts[new] = at[again], sizes[again]
            self.known[slots[new]] = np.column_stack(
                [head[new].view(np.int64), tail[new].view(np.int64), size[new], starts[new] << 32 | counts[new]])
            # The slot's last piece, as the line above leaves it.
            self.long.update((slots[i], data[begin[i]:end[i]]) for i in new[size[new] > 16].tolist())
        after = np.cumsum(counts)
        ids = self.ids[np.repeat(starts - after + counts, counts) + np.arange(after[-1])]
        return np.split(ids, after[np.searchsorted(end, ends[:-1])])


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> FragmentEncoder:
    """One encoder per worker process and tokenizer, so later tasks find its pieces known."""
    return FragmentEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()
