"""Streaming jobs must match batch results regardless of arrival order, micro-batch boundaries, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas import jobs
from tests.support import make_arrow_table


@pytest.mark.parametrize("name", ["stream_active_establishments"])
def test_micro_batch_io_is_independent_of_table_size(
    spark, tmp_path, out, event_log, name
):
    def ingest_batch(company_ids: list[int], first_row_id: int):
        # Synthetic establishments, with a distinct address per company ID.
        base_row = {"source_file": "K202509.ESTABELE0.csv", "situacao_cadastral": "02"}
        rows = [
            base_row
            | {
                "row_id": row_id,
                "cnpj_basico": str(company_id),
                "logradouro": f"RUA {company_id}",
            }
            for row_id, company_id in enumerate(company_ids, first_row_id)
        ]
        pq.write_table(
            make_arrow_table("estabelecimentos", rows),
            tmp_path / f"estabelecimentos.parquet/{first_row_id}.parquet",
        )
        with event_log() as events:
            result_df = getattr(jobs, name)(spark, str(tmp_path), out)
        return result_df, events

    (tmp_path / "estabelecimentos.parquet").mkdir()
    _, events = ingest_batch([*range(12_000), *[7] * 6000], first_row_id=0)
    assert events.largest_shuffle_read < 3000
    result_df, events = ingest_batch([5, 7, 20_000, 20_000, 20_001], first_row_id=10**6)
    assert (events.rows_read, events.rows_written) == (5, 2)
    assert result_df.count() == 12_002 and any(
        Path(out, name, "progress/state").rglob("*.changelog")
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
