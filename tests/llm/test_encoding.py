"""Remembered words must give the ids that the tokenizer gives for the whole text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodscan.llm.encoding import text_encoder

TEXTS = [
    "",
    " ",
    "a ",
    " leading blank",
    "Plain words, (in brackets) 1,234.5 and ab12cd",
    "it's l'été 'tis ROCK'N'ROLL",
    "line\nbreak a.\n-b\n\nparagraph end\n next",
    "tab\tbetween\r\nwords  and   wide gaps",
    "ÉCOLE œuvre İstanbul ŉ ſ ǅ ª º µ",
    "ΟΔΟΣ Σας Жé éЖ 漢字 é x",
    "<|endoftext|> a<|endoftext|>b <b>bold</b>",
    "long" * 500,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode, whole = text_encoder(path), Tokenizer.from_file(path)
    for text in [*TEXTS, " ".join(TEXTS), "\n".join(TEXTS)]:
        ids = np.frombuffer(encode(text), dtype="<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text
