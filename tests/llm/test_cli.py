"""Tests for the corpus CLI commands, run as a pipeline. The email address is fictitious."""

import subprocess
import sys
from pathlib import Path
from random import Random
from unittest.mock import patch

from starloom.llm import cli, shipping
from tests.llm.support import random_text
from tests.support import collect_sorted_rows


def test_cli_pipeline_runs_end_to_end(spark, folder_of):
    rng = Random(20)
    texts = [f"{random_text(rng, 60)} ana@mail.example" for _ in range(4)]
    rows = [(n, text, "web") for n, text in enumerate([*texts, texts[0], "too short"])]
    data_dir = folder_of(rows, [(1, texts[3])])
    chained_commands = [
        "filter-quality",
        "dedup-documents --percent 90",
        f"decontaminate {data_dir}/benchmark.parquet --radius 5 --blocks 3",
        "dedup-lines",
        "dedup-passages --min-bytes 200",
        "redact",
        "mix web=1 --total-words 366",
        "shard 2",
    ]
    terminal_commands = [
        "quality-ledger",
        f"scan-secrets {data_dir}/ledger",
        "pack --sequence-length 512",
    ]
    input_path = f"{data_dir}/documents.parquet"
    with patch.object(cli, "build_session", return_value=spark):
        for command in chained_commands + terminal_commands:
            name, *options = command.split()
            cli.main([name, input_path, f"{data_dir}/{name}", *options])
            input_path = (
                f"{data_dir}/{name}" if command in chained_commands else input_path
            )

    assert {
        command.split()[0] for command in chained_commands + terminal_commands
    } == set(cli.COMMANDS)
    expected = [
        (n, texts[n].replace("ana@mail.example", "[EMAIL]")) for n in (0, 0, 1, 1, 2, 2)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(input_path).select("doc_id", "text"))
        == expected
    )


def test_readme_lists_all_commands():
    readme = Path(cli.__file__).with_name("README.md").read_text()
    assert [name for name in cli.COMMANDS if f"`{name}" not in readme] == []


def test_ship_library_sends_importable_archive_once(spark, tmp_path):
    context = spark.sparkContext
    with (
        patch.object(shipping, "_supplied_contexts", set()),
        patch.object(shipping, "scratch_folder", return_value=f"{tmp_path}/library"),
        patch.object(context, "master", "yarn"),
        patch.object(context, "addPyFile") as mock_add_py_file,
    ):
        for _ in range(2):
            shipping.ship_library(spark)
    mock_add_py_file.assert_called_once_with(f"{tmp_path}/library.zip")
    script = (
        "import sys; sys.path.insert(0, 'library.zip'); import starloom.llm.hashing"
    )
    subprocess.run([sys.executable, "-E", "-c", script], cwd=tmp_path, check=True)
