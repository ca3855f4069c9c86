from pulsefold.llm.__main__ import main
from pulsefold.llm.token_shards import count_tokens
from tests.llm.corpora import documents, collect_sorted


def test_token_shards_writes_shards_and_result_table(
    spark, tokenizer_file, tmp_path, monkeypatch
):
    monkeypatch.setattr("pulsefold.cli.build_session", lambda master: spark)
    input_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "shards")
    documents(spark, [(5, "Hello"), (3, None)]).write.parquet(
        f"{input_dir}/documents.parquet"
    )

    path_args = ["--input", input_dir, "--output", output_dir]
    main(["token_shards", *path_args, "--tokenizer-file", tokenizer_file])

    result = spark.read.parquet(f"{output_dir}/token_shards_result.parquet")
    assert collect_sorted(result.select("doc_id", "start", "n_tokens")) == [
        (3, 0, 1),
        (5, 1, 2),
    ]
    assert collect_sorted(count_tokens(spark, output_dir, [2])) == [(2, 2)]
