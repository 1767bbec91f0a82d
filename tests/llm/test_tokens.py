from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattline.llm import bpe_codec, pretokens, token_counts
from wattline.llm.pretokens import vocabulary

TEXTS = ["", "Hello world's end, it's 2024!", "  two  spaces \n\n x", "a<|endoftext|>b <|endoftext|>",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 30, "naïve 漢字 😀😀 ½²", "\x00\x1c\x85 　x"]


def test_counts_and_ids_equal_the_library(vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    content = open(vocabulary_file, encoding="utf-8").read()
    lengths = token_counts.PieceLengths(vocabulary(content))
    coder = bpe_codec.encoder(content)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Co", "Cs"]), max_size=60)
           | st.text("abehnorst' \n.,<|>19é", max_size=60))
    def compare(text):
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(coder.encode(text)) == ids
        assert token_counts.text_length(text, lengths) == len(ids)

    compare()
    for text in TEXTS:
        compare.hypothesis.inner_test(text)


def test_tables(spark, odd_documents, no_documents, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    decoded = bpe_codec.decode(bpe_codec.encode(odd_documents, vocabulary_file), vocabulary_file).collect()
    given_rows = odd_documents.select("doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.text) for r in decoded) == sorted(
        (str(r.doc_id), r.text or "") for r in given_rows)
    counts = token_counts.token_counts(odd_documents, vocabulary_file).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in counts) == sorted(
        (len((r.text or "").encode()), n := len(library.encode(r.text or "", add_special_tokens=False).ids), n > 1024)
        for r in given_rows)
    assert token_counts.token_counts(no_documents, vocabulary_file).count() == 0
    assert bpe_codec.encode(no_documents, vocabulary_file).count() == 0


def test_every_character_is_split_as_the_library_does(vocabulary_file):
    split = Tokenizer.from_file(vocabulary_file).pre_tokenizer.pre_tokenize_str
    for start in range(0, 0x110000, 64):
        codes = [c for c in range(start, start + 64) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{chr(c)}1{chr(c)}! " for c in codes)
        assert pretokens.pieces(text) == [text[a:b] for _, (a, b) in split(text)]
