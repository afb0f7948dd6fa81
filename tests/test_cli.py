import json

from tests import toy_songs
from tests.comparison import assert_rows_equal
from tests.toy_songs import WORDS_BY_GENRE
from versewood.cli import main
from versewood.sources.small import create_small_dataframe
from versewood.sources.versions import VersionedTable
from versewood.streaming.serving import read_responses


def test_end_to_end_from_csv_to_predictions(spark, tmp_path, capsys):
    source_path = toy_songs.write_csv_file(
        tmp_path / "songs.csv", toy_songs.generate_song_rows()
    )
    corpus_args = ["--corpus", f"{tmp_path}/corpus"]
    model_args = ["--model", f"{tmp_path}/model"]
    assert main(["merge", source_path, *corpus_args]) == 0
    assert (
        main(
            [
                "train",
                *corpus_args,
                *model_args,
                "--num-trees",
                "8",
                "--num-buckets",
                "64",
            ]
        )
        == 0
    )
    assert main(["prepare", source_path, *corpus_args, *model_args]) == 0

    assert main(["classify", *model_args, WORDS_BY_GENRE["pop"], ""]) == 0
    responses = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [response["genre"] for response in responses] == ["pop", None]
    assert [response["error"] for response in responses] == [None, "No lyrics provided"]

    rows = [(1, WORDS_BY_GENRE["rock"]), (2, None)]
    requests_df = create_small_dataframe(
        spark, rows, "request_id bigint, lyrics string"
    )
    requests_df.write.parquet(f"{tmp_path}/table")
    requests_df.write.json(f"{tmp_path}/inbox")
    for command, input_dir in (("classify-table", "table"), ("serve", "inbox")):
        path_args = [
            "--requests",
            f"{tmp_path}/{input_dir}",
            "--output",
            f"{tmp_path}/{command}",
        ]
        assert main([command, *model_args, *path_args]) == 0
    for result_df in (
        VersionedTable(spark, f"{tmp_path}/classify-table").read(),
        read_responses(spark, f"{tmp_path}/serve/table"),
    ):
        assert_rows_equal(
            result_df.select("request_id", "genre"), [(1, "rock"), (2, None)]
        )


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["classify", "--model", str(tmp_path), "la la"]) == 1
    assert "Failed to load model" in capsys.readouterr().err
