"""Track the dump files each stage output was built from and detect when they change."""

import json
from collections.abc import Iterator

from firmatlas import files
from firmatlas.sources.digests import (
    TableState,
    find_changed_files,
    compute_table_states,
)
from firmatlas.sources.tables import Tables

# Stages in execution order, mapped to the source tables each one reads in addition to upstream stage outputs.
STAGE_TABLES = {
    "active_by_city": ("estabelecimentos", "municipios"),
    "segment_by_activity": (),
    "enrich_with_companies": ("empresas", "code_lists"),
    "link_partners": ("socios", "code_lists"),
    "registry_to_map": (),
}
STAGES = tuple(STAGE_TABLES)


class StageInputs:
    """Maintain a manifest in each stage's directory with the state of every table read by it or an upstream stage.

    A stage inherits the table states recorded upstream, so one built from a stale stage is also stale and remains so
    until it is rebuilt. A stage without a manifest is treated as having no input files.
    """

    def __init__(self, source: Tables, out: str):
        self.source, self.out = source, out
        self._now = compute_table_states(
            source, _get_tables_through_stage(STAGES[-1]), map(self._noted, STAGES)
        )

    def changes(self, stage: str) -> Iterator[tuple[str, str, str]]:
        """Yield ``(table, file_name, change_type)`` for each dump file that differs from the stage's manifest."""
        recorded_states = self._noted(stage)
        for table in _get_tables_through_stage(stage):
            for file_name, change_type in find_changed_files(
                recorded_states.get(table, {}), self._now[table]
            ).items():
                yield table, file_name, change_type

    def record(self, stage: str) -> None:
        """Write the manifest for a stage that has just been built."""
        stage_index = STAGES.index(stage)
        states = {table: self._now[table] for table in STAGE_TABLES[stage]}
        upstream_states = self._noted(STAGES[stage_index - 1]) if stage_index else {}
        files.write_text(
            self.source.spark, self._note(stage), json.dumps(states | upstream_states)
        )

    def _note(self, stage: str) -> str:
        return f"{self.out}/{stage}/_inputs.json"

    def _noted(self, stage: str) -> dict[str, TableState]:
        spark = self.source.spark
        manifest_path = self._note(stage)
        return (
            json.loads(files.read_text(spark, manifest_path))
            if files.exists(spark, manifest_path)
            else {}
        )


def _get_tables_through_stage(stage: str) -> list[str]:
    return list(
        dict.fromkeys(
            table
            for name in STAGES[: STAGES.index(stage) + 1]
            for table in STAGE_TABLES[name]
        )
    )
