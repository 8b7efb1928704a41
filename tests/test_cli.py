"""End-to-end CLI tests, from synthetic feeds to reports."""

import pytest

from selvedge.cli import main
from selvedge.plans import gold, indexing
from selvedge.streaming.supply import CurrentStock
from tests.helpers import at, table


def test_lakehouse_commands_run_end_to_end(spark, lakehouse, tmp_path, capsys):
    data_args = ["--data", str(tmp_path / "feeds")]
    root_args = ["--root", lakehouse.root]
    main(["generate", *data_args])
    main(["refresh", *data_args, *root_args])
    assert "climate_profile" in capsys.readouterr().out

    main(["index", *root_args])
    assert (
        indexing.trend_index(lakehouse).read().count()
        == gold.table(lakehouse, "trends").read().count()
        > 0
    )

    main(
        [
            "stream",
            "current_stock",
            "--data",
            lakehouse.table("bronze", "inventory_raw").folder,
            *root_args,
        ]
    )
    assert CurrentStock(lakehouse).current().count() == 200

    request = {
        "request_id": 1,
        "collection_id": "c",
        "brief": "Boxy",
        "materials": ["Silk"],
        "submitted_at": at(0),
    }
    table(spark, "collection_requests", request).write.parquet(
        f"{data_args[1]}/collection_requests.parquet"
    )
    collection_sku = {"collection_id": "c", "sku": "planned"}
    table(spark, "collection_skus", collection_sku).write.parquet(
        f"{data_args[1]}/collection_skus.parquet"
    )
    main(["curate", *data_args, *root_args])
    entities = ("collections", "materials", "garments")
    assert [lakehouse.table("gold", name).read().count() for name in entities] == [
        1,
        1,
        201,
    ]
    main(
        [
            "review",
            *data_args,
            *root_args,
            "--model",
            "selvedge.operators.inference:load_echo_model",
        ]
    )
    proposal = (
        lakehouse.table("gold", "collection_reviews").read().first().trend_proposal
    )
    assert proposal.startswith("Brief: Boxy") and "Silhouette: Boxy" in proposal
    main(["search", *data_args, *root_args])
    assert lakehouse.table("gold", "trend_hits").read().count() == 5

    main(["train", "segments", *root_args])
    assert "sku_segments_model" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="No demand model"):
        main(["forecast", *root_args])


def test_decisions_are_applied_and_queried(spark, lakehouse, tmp_path):
    decision = {
        "decision_id": "d",
        "collection_id": "c",
        "decision_type": "approve",
        "decided_at": at(0),
    }
    table(spark, "decisions_raw", decision).write.parquet(
        str(tmp_path / "decisions_raw.parquet")
    )
    main(["apply", "decisions_raw", "--data", str(tmp_path), "--root", lakehouse.root])
    assert gold.table(lakehouse, "decisions").read().count() == 1

    main(
        [
            "query",
            "approval_state",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "state"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "state")).first().stage == "buyer_review"


def test_price_training_and_rework_run_from_data_directory(
    spark, lakehouse, data_dir, capsys
):
    root_args = ["--root", lakehouse.root]
    with pytest.raises(SystemExit, match="needs --data"):
        main(["train", "price", *root_args])
    main(["train", "price", "--data", data_dir, *root_args])
    assert "price_sensitivity_model" in capsys.readouterr().out
    main(["review", "--about", "modifications", "--data", data_dir, *root_args])
    assert (
        not lakehouse.table("gold", "reworks")
        .read()
        .filter("revised_text LIKE '[Placeholder]%'")
        .isEmpty()
    )
