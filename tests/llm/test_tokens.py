from stockyard.llm.tokens import Tokenizer


def test_encoding_is_built_lazily_and_cached(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr("tiktoken.Encoding")
        tokenizer = Tokenizer(spark)
    encoding = tokenizer.encoding
    assert tokenizer.encoding is encoding and tokenizer.end_of_text == encoding.n_vocab
