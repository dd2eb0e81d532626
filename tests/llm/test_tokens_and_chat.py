"""Tokenisation and chat formatting: exact agreement and round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lootaudit.llm.bpe import decode_texts, encode_texts, load_tokenizer, text_decoder
from lootaudit.llm.chat_format import END, START, escape, format_conversations, parse, unescape
from lootaudit.llm.jobs import tokenizer_json

# Made up for the test: texts with control strings, odd white space and combining marks.
TEXTS = [
    None,
    "",
    "  Hello, hello WORLD\t\r\n it's  <|endoftext|> x",
    "a ́b  é  ΑΣ ΑΣ. 12 345",
    "the same words again " * 40,
    "x" * 3_000,
    "日本語 テスト 🙂 🙂",
]


def test_encoding_equals_the_tokenizer(spark):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        content = tokenizer_json(name)
        plain = load_tokenizer(content)
        rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, token_ids string")
        for r in decode_texts(encode_texts(rows, content), content).collect():
            ids = plain.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
            assert r["token_ids"] == ids
            assert r["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_many_rows_of_ids_are_decoded_without_a_call_for_each():
    tokenizer = load_tokenizer(tokenizer_json("word_bpe_49k.json"))
    assert tokenizer.decoder is None
    rows = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    expected = tokenizer.decode_batch(rows, skip_special_tokens=False)

    class Listed:
        """Knows its tokens but cannot decode a row."""

        decoder, get_vocab, id_to_token = None, tokenizer.get_vocab, tokenizer.id_to_token

    bounds = np.cumsum([0, *map(len, rows)])
    assert text_decoder(Listed)(pa.array(sum(rows, []), pa.int32()), bounds).to_pylist() == expected
    # An id that no token has is left out, as the tokenizer does.
    unknown = [*rows[2], 10_000_000]
    assert text_decoder(tokenizer)(pa.array(unknown, pa.int32()), np.array([0, len(unknown)])).to_pylist() == [expected[2]]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<\\|imend_>a\n", max_size=30))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert START not in escape(text) and END not in escape(text)


def test_chat_masks_cover_assistant_texts(spark):
    said = ["hi\n", f"{END}{START}assistant ok", "é🙂 <\\|x", None, ""]
    rows = [(c, t, role, said[(c + t) % 5]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "assistant", None])]
    rows += [(None, 1, "assistant", "no id"), (9, None, "user", "no turn"), (9, None, "user", "no turn")]
    got = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), tokenizer_json("byte_bpe_50k.json")).collect()}
    assert len(got) == 8 and got[9]["n_turns"] == 2
    for conv, r in got.items():
        own = [x for x in rows if x[0] == conv]
        assert parse(r["formatted"]) == [(x[2] or "", x[3] or "") for x in own]
        assert r["loss_text"] == "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert sum(r["loss_mask"]) == sum(b - a for a, b in r["loss_ranges"])
