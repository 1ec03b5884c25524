"""End-to-end CLI tests covering settings files, commands and exit codes."""

import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from starloom.cli import main
from starloom.cli.analyses import ANALYSES
from starloom.cli.commands import COMMANDS
from starloom.settings import DeploymentConfig, read_settings
from starloom.sources.brokers import KafkaBroker
from starloom.warehouse.star import FACT
from tests.support import sample_folder

SETTINGS = """
warehouse = {{ folder = "{warehouse}" }}
source = {{ folder = "{source}" }}
broker = {{ path = "{topics}" }}
change_log = {{ path = "{source}/vendas_cdc.parquet" }}
envelopes = {{ path = "{source}/vendas_envelopes.parquet", topics = ["loja.dbo.PEDIDOS", "other"] }}
column_store = {{ path = "{warehouse}-columns" }}
document_store = {{ path = "{warehouse}-documents", format = "json" }}
"""

# Commands within a stage write to different tables and depend only on earlier stages.
COMMAND_STAGES = (
    ("load-fact 2021 --null-discount-as-zero",),
    (
        "order-documents",
        "maintain-fact",
        "load-customers",
        "load-suppliers",
        "load-products",
        "load-product-groups",
        "load-salespeople --method mask",
        "load-calendar --start 2020-01-01",
        "monthly-products",
        "extract-lines 2022 {out}/lines",
        "extract-increment pedidos pedido",
        "extract-pages grupos grupo {out}/pages",
        "extract-query {out}/q.sql {out}/groups n=5",
        "upsert-products",
        "sink-documents",
        "sink-typed",
        "archive-topics",
        "watch-costs",
        "window-totals --width 15",
        "group-totals",
        "sku-totals",
        "provisional-totals",
        "closed-totals",
        "join-lines",
        "edit-sessions",
        "decode-envelopes",
        "create-statements",
        "sink-external dim_produto produtos --key-field id --version-field data_carga",
    ),
    (
        "fold-fact 202501",
        "replicate pedidos",
        "merge dim_produto_grupo {out}/groups",
        "sync-products",
    ),
    ("refresh --run-id one", "ingest-lines --target-topic linhas"),
    (
        "deliver --run-id one",
        "sum-fact",
        "export-flat {out}/flat",
        "analyse quarantine",
        "export-by-salesperson 2025 {out}/sellers",
        "list-unused fato_vendas",
        "export-pseudonymised dim_cliente {out}/customers razao_social=hash",
    ),
    ("compact dim_cliente", "backfill"),
    ("publish", "publish-products --topic outro"),
)


@pytest.fixture
def starloom(spark, warehouse, tmp_path):
    settings_path = tmp_path / "site.toml"
    source_dir = sample_folder("sf0.001")
    topics_dir = tmp_path / "topics"
    topics_dir.mkdir()
    shutil.copyfile(
        f"{source_dir}/produto_mensagens.parquet", topics_dir / "first.parquet"
    )
    settings_path.write_text(
        SETTINGS.format(warehouse=warehouse.root, source=source_dir, topics=topics_dir)
    )
    with patch.object(main, "build_session", return_value=spark):
        options = [f"--settings={settings_path}", "--as-of=2025-12-31"]
        yield lambda command: main.main([*options, *command.split()])


def test_loads_fact_writes_report_and_rejects_duplicate_load(
    spark, starloom, warehouse, tmp_path
):
    assert starloom("analyse monthly-totals") == 1
    assert starloom("load-fact 2025") == 0
    assert starloom("load-fact 2025") == 1
    assert starloom(f"analyse monthly-totals --output {tmp_path}/report") == 0
    line_count = (
        spark.read.parquet(f"{tmp_path}/report").groupBy().sum("line_count").first()[0]
    )
    assert line_count == warehouse.read(FACT).count() > 0


@pytest.mark.parametrize("name", COMMANDS)
def test_command_handler_accepts_declared_arguments(name):
    handler, arguments = COMMANDS[name]
    declared_kwargs = {
        flag.lstrip("-").replace("-", "_"): None for flag, _ in arguments
    }
    inspect.signature(handler).bind(None, **declared_kwargs)


def test_every_command_runs(starloom, tmp_path):
    assert {command.split()[0] for stage in COMMAND_STAGES for command in stage} == set(
        COMMANDS
    )
    query = "SELECT grupo AS id, nome AS descricao FROM grupos WHERE grupo < :n"
    (tmp_path / "q.sql").write_text(query)
    with ThreadPoolExecutor(max_workers=6) as pool:
        for stage in COMMAND_STAGES:
            exit_codes = pool.map(
                starloom, (command.format(out=tmp_path) for command in stage)
            )
            assert [
                command for command, exit_code in zip(stage, exit_codes) if exit_code
            ] == []


def test_readme_lists_every_command_and_analysis():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in (*COMMANDS, *ANALYSES) if f"`{name}" not in readme] == []


def test_example_settings_define_complete_deployment(spark, monkeypatch):
    # These are dummy passwords for the test.
    monkeypatch.setenv("SOURCE_PASSWORD", "not-a-secret")
    monkeypatch.setenv("STORE_PASSWORD", "not-a-secret-either")
    example_path = Path(__file__).parent.parent / "site.example.toml"
    config = DeploymentConfig(
        spark, read_settings(str(example_path)), date(2025, 12, 31)
    )
    catalogue = config.source.routes["skus"]
    assert (
        catalogue.url.endswith("/catalogue")
        and catalogue.options["password"] == "not-a-secret"
    )
    assert "not-a-secret" not in repr(config) + repr(config.source)
    assert isinstance(config.broker, KafkaBroker)
    assert config.courier("column_store").destination.batch_size == 10_000
    assert config.courier("document_store").destination.format == "json"
