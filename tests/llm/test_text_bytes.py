"""Words found in flat byte arrays, against a plain search in each text."""

import random
import re

import numpy as np
import pyarrow as pa

from encore.llm.text_bytes import STRETCH_BYTES, byte_table, find_words, text_bytes

LETTERS = byte_table([*range(65, 91), *range(97, 123)])


def test_words_end_with_their_text():
    draw = random.Random(3)
    texts = ["".join(draw.choices("abC  ", k=draw.randint(0, 6))) for _ in range(500)] + [None, "", "ab", "", "", "ab", None]
    words = find_words(*text_bytes(pa.array(texts)), LETTERS)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    expected = [re.findall("[a-z]+", (t or "").lower()) for t in texts]
    assert [found[a:b] for a, b in zip(words.first, words.first[1:])] == expected
    assert len(set(zip(found, words.code.tolist()))) == len(set(found)) == len(set(words.code.tolist()))


def test_a_word_has_one_hash_wherever_it_stands():
    long = "x" * (2 * STRETCH_BYTES + 5)
    text = " ".join(["word", long, "word"] + ["filler"] * STRETCH_BYTES + ["word", long])
    code = find_words(*text_bytes(pa.array([text])), LETTERS).code
    assert code[0] == code[2] == code[-2] and code[1] == code[-1]
    assert len(np.unique(code)) == 3
    assert not len(find_words(*text_bytes(pa.array([], pa.string())), LETTERS).code)
