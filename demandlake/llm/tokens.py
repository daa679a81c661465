"""Encode texts as token ids using a pretrained tokenizer in the JSON format of the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from demandlake.llm.arrays import as_list, binary_array, flatten_bytes, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 800_000
_WORD_BATCH_SIZE = 128


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding, and appends ``eos_id`` to each.

    With a ``word_cache``, each distinct word is encoded only once, which is many times faster. This produces the
    same ids only if the tokenizer discards whitespace and tokenizes each word independently.
    """

    def __init__(
        self, tokenizer_json: str, eos_id: int, memo: dict[str, pa.Table] | None = None
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._memo = eos_id, memo

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _text_ids(self, text: bytes) -> bytes:
        return np.array(
            self._encoding(text.decode(errors="replace")).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortize per-call overhead, then map tokens back to words by offset."""
        ids, token_counts = [], [np.zeros(0, np.int64)]
        for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = [
                word.decode(errors="replace")
                for word in as_list(words[batch_start : batch_start + _WORD_BATCH_SIZE])
            ]
            encoding, word_offsets = self._encoding(" ".join(batch)), np.cumsum(
                [0, *(len(word) + 1 for word in batch)]
            )
            ids += encoding.ids
            token_counts.append(
                np.diff(
                    np.searchsorted(
                        [start for start, _ in encoding.offsets], word_offsets
                    )
                )
            )
        return binary_array(
            np.array(ids, TOKEN_ID_DTYPE),
            np.concatenate(token_counts) * TOKEN_ID_DTYPE.itemsize,
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, using the ``word_cache`` table stored in ``memo``.

        The cache retains the earliest words seen, which are mostly the frequent ones, plus the latest additions.
        """
        word_cache = self._memo.get("known") or pa.table(
            {"word": words[:0], "ids": pa.array([], pa.binary())}
        )
        word_indices = pc.index_in(word_cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.table(
            {
                "word": (uncached_words := words.take(miss_indices)),
                "ids": self._new_word_ids(uncached_words),
            }
        )
        self._memo["known"] = pa.concat_tables(
            [word_cache[:_WORD_CACHE_SIZE], new_entries]
        )
        ids = pa.concat_arrays(
            [
                *word_cache["ids"].filter(word_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        if self._memo is None:
            data, offsets = flatten_bytes(
                pa.array(map(self._text_ids, as_list(texts)), pa.large_binary())
            )
        else:
            text_indices, word_codes, words = split_words(texts)
            data, offsets = flatten_bytes(
                self._word_ids(words.cast(pa.binary())).take(word_codes)
            )
            offsets = offsets[np.searchsorted(text_indices, np.arange(len(texts) + 1))]
        offsets //= TOKEN_ID_DTYPE.itemsize
        return (
            np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )
