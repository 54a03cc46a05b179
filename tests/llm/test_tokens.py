"""Encoding against the tokenizers library, and token files against their own input."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimflow.llm import bpe, token_files

# Made-up texts: contractions, mixed scripts, control characters, special tokens, endless words.
TEXTS = ["", None, " ", "Hello  world, it's  fine.\n\n\tYes?", "a<|endoftext|>b", "I'LL x's DON'T", "é é ﬁ ½ ४ 漢字 \U0001F600",
         "x" * 30_000, "word " * 20_000, "a,,,''s s''s #%%% x_y", "x\x00y \x1f\x85   z", "İstanbul ΣΑΣ", "Hello  world, it's  fine.\n\n\tYes?"]


def tokenizer(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "extra") for i, text in enumerate(TEXTS)], "doc_id long, text string, token_ids string")


def test_automaton_encodes_and_decodes_as_the_library_does(docs):
    coder = bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library = tokenizer("byte_bpe_50k.json")
    rows = bpe.encode_and_decode(docs, coder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_token_files_return_every_id_in_document_order(docs):
    library = tokenizer("word_bpe_49k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = sorted(token_files.written_and_read(docs, path, end=2).collect(), key=lambda r: r.doc_id)
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row in rows:
        expected = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_no_documents_make_empty_token_files(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.written_and_read(docs.where("false"), path, end=2).count() == 0


def test_blocks_decode_by_segment_and_report_damage():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.01, 600_000), 999).astype(np.uint16)
    table = token_files.FrequencyTable(np.bincount(ids, minlength=1000))
    block = token_files.encode_block(ids, table)
    length = token_files.STEPS * block["lanes"]
    last = len(block["offsets"]) - 1
    assert last > 1 and len(block["words"]) < 1.3 * len(ids)
    assert (token_files.decode_segment(block, last, len(ids) - last * length, table) == ids[last * length:]).all()
    assert (token_files.decode_segment(block, 1, length, table) == ids[length:2 * length]).all()
    block["words"] = bytes(len(block["words"]))
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(block, 1, length, table)


def test_pieces_have_the_ids_of_the_whole_tokenizer():
    """Made-up texts with contractions, accents, marks of special tokens and odd white space."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        coder = token_files.PieceTokenizer(file.read(), end=2)
    texts = ["it's <|endoftext|> x<|startoftext|>y", "Éà ÀÉÎ×÷ µmª ßẞ İΣ Σας Straße", "a\tb\r\nc\xa0d", "12ab34 a.b,c!! ''ll 'S",
             "é é <| |>", "日本 x１２", "", "  ", "\x00\x1f a\x7fb", "o'clock we'LL", "ÿŸ  x", "a<|", "ab" * 5000]
    for text in texts:
        ids = np.frombuffer(coder.encode(text), np.uint16).tolist()
        assert ids == [*coder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
