"""Fast exact token ids of whole texts: each distinct word of a batch is encoded once and remembered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered between batches by one worker.
MEMORY = 400_000


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and ends words at punctuation.

    For such a tokenizer a text's ids are those of its words in order, so words can be encoded
    apart. Texts that hold ``<|`` may contain special tokens and are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        known = self.known
        new = [w for w in words if w not in known]
        if len(known) + len(new) > MEMORY:
            known = self.known = {}
            new = words
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            known.update(zip(part, [x.tobytes() for x in self._whole(part)]))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets of the texts in them; nulls are empty."""
        texts = texts.cast(pa.string()).fill_null("")
        special = np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False))
        plain = pc.ascii_lower(texts)
        plain = pc.replace_substring_regex(plain, r"([\p{L}\p{N}])([!-&(-/:-@\[-`{-~])", r"\1 \2")
        lists = pc.ascii_split_whitespace(plain)
        coded = lists.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        code = coded.indices.to_numpy()
        count = size[code]
        ends = np.cumsum(count)
        source = np.repeat((np.cumsum(size) - size)[code] - (ends - count), count)
        out = flat[source + np.arange(len(source))]
        at = np.concatenate([[0], ends])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        if len(special):
            parts = [out[a:b] for a, b in zip(at[:-1], at[1:])]
            for i, x in zip(special, self._whole(texts.take(pa.array(special)).to_pylist())):
                parts[i] = x
            out, at = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return out, at
