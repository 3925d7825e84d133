import pytest

from veil.llm.encoding import load_tokenizer, piece_ids, tokenizer_path

PIECES = ["word", " word", "Word,", " naïve--", "İstanbul", "ŒUVRE.", "dog's", "dog'", " 555-8958", "a<|endoftext|>", "\nNew",
          "x_", "Σας", "a̸=", "日本語", " ", " ,", "..."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_the_tokenizer_does(name):
    tokenizer = load_tokenizer(tokenizer_path(name))
    expected = [tokenizer.encode(piece, add_special_tokens=False).ids for piece in PIECES]
    assert [list(ids) for ids in piece_ids(tokenizer, PIECES)] == expected
