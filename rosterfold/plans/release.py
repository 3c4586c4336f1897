"""Release staged sources to a serving store: merge, validate, promote, sync and roll back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df, materialize
from rosterfold.functions.dates import to_utc
from rosterfold.operators import deliveries, gates, merging, sync
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.export import build_serving_documents
from rosterfold.operators.history import carry_provenance
from rosterfold.operators.pushing import PushPolicy
from rosterfold.plans.build import CANONICAL, EXPORT
from rosterfold.plans.outcome import Outcome
from rosterfold.plans.partitioned import PartitionedPeopleTable
from rosterfold.plans.publishing import FAILED, PENDING, PROMOTED
from rosterfold.plans.refresh import merge_delivered, merge_people
from rosterfold.plans.syncing import SyncManager
from rosterfold.schemas import KEY
from rosterfold.sources.document_stores import DocumentStore
from rosterfold.sources.table import HIGH_COMPRESSION_CODEC, Table

ROLLBACK = "rollback"
RETAINED_RELEASES = 4

_FIRST_BUILD = "build"
_LOG_SCHEMA = """
    release_no int, label string, status string, serving_no int, people bigint,
    verdicts array<struct<rule_id string, checked bigint, violations bigint, passed boolean>>,
    promoted_at timestamp, rolled_back_at timestamp, sync_no int,
    synced struct<inserted bigint, updated bigint, deleted bigint>
"""
_SYNC_METADATA_SCHEMA = f"{KEY} string, last_synced_at timestamp, sync_hash string"
_SYNC_ACTIONS = {
    "inserted": sync.INSERT,
    "updated": sync.UPDATE,
    "deleted": sync.DELETE,
}


@dataclass
class _ReleaseLogEntry:
    release_no: int
    label: str | None
    status: str
    serving_no: int | None
    people: int | None = None
    verdicts: list[dict] = field(default_factory=list)
    promoted_at: datetime | None = None
    rolled_back_at: datetime | None = None
    # The sync that follows this entry and, once it has finished, its write counts.
    sync_no: int | None = None
    synced: dict[str, int] | None = None


class ReleaseManager:
    """Manage numbered versions of the canonical table (one record per person) under ``root``.

    The release log has one row per release or rollback and is the source of truth for which version
    and export are active. A release that fails its quality gate or is interrupted therefore changes
    neither, and a rollback moves no data.
    A sync compares documents by ``hash_column`` if given, otherwise by their full content.
    Only one instance may operate on a root at a time.
    """

    def __init__(self, spark: SparkSession, root: str, hash_column: str | None = None):
        self._spark = spark
        self._root = root
        self._hash_column = hash_column
        self._syncs = SyncManager(spark, f"{root}/sync", hash_column)
        self._log, self._synced = (
            Table(
                spark, f"{root}/{name}", compression=HIGH_COMPRESSION_CODEC
            ).create_if_missing(create_local_df(spark, [], schema).schema)
            for name, schema in (
                ("release_log", _LOG_SCHEMA),
                ("synced_people", _SYNC_METADATA_SCHEMA),
            )
        )
        log_rows = self.log().orderBy("release_no").toArrow().to_pylist()
        self._entries = [_ReleaseLogEntry(**row) for row in log_rows]

    def log(self) -> DataFrame:
        """Return the log, with each entry's gate results, resulting active release and sync counts."""
        return self._log.read()

    def has(self, label: str) -> bool:
        """Return whether ``label`` is already logged, so that a resumed job can skip that step."""
        return any(entry.label == label for entry in self._entries)

    def serving_no(self) -> int | None:
        """Return the active release number, or None if no release has been promoted."""
        return self._entries[-1].serving_no if self._entries else None

    def awaits_sync(self) -> bool:
        """Return whether the latest log entry is still waiting for a sync to finish."""
        return bool(self._entries) and self._entries[-1].synced is None

    def publish(
        self,
        sources: Mapping[str, DataFrame],
        run_time: datetime,
        rules: Sequence[gates.GateRule] = gates.RELEASE_RULES,
        allow_resize: bool = False,
    ) -> Outcome:
        """Re-merge the staged sources and ``submit`` the result, adding the record-level rules."""
        merged = derive_fields(merging.merge_sources(sources, run_time), run_time)
        if self.serving_no() is not None:
            merged = carry_provenance(self.version(self.serving_no()).records(), merged)
        rules = [*gates.record_rules(list(sources)), *rules]
        return self.submit(merged, rules, run_time, allow_resize=allow_resize)

    def submit(
        self,
        candidate: DataFrame,
        rules: Sequence[gates.GateRule],
        run_time: datetime,
        label: str | None = None,
        allow_resize: bool = False,
    ) -> Outcome:
        """Write ``candidate`` as a new version, validate the written data, and promote it if valid.

        The release fails if it violates any of ``rules``. Unless ``allow_resize`` is set, an
        otherwise valid version stays pending if its row count differs too much from the active
        release's. The result's rows are the quality gate verdicts.
        """
        release_no = len(self._entries)
        serving_no = self.serving_no()
        if serving_no is not None and not allow_resize:
            rules = [*rules, gates.row_count_rule(self._entries[serving_no].people)]
        people = self.version(release_no).replace(candidate).records()
        verdicts = gates.quality_gate(people, rules).toArrow().to_pylist()
        failed_rules = {
            v["rule_id"]: v["violations"] for v in verdicts if not v["passed"]
        }

        entry = _ReleaseLogEntry(
            release_no, label, FAILED, serving_no, people.count(), verdicts
        )
        if not failed_rules:
            self._export(release_no).replace(build_serving_documents(people))
            entry.status, entry.serving_no, entry.promoted_at = (
                PROMOTED,
                release_no,
                to_utc(run_time),
            )
        elif list(failed_rules) == [gates.STABLE_SIZE]:
            entry.status = PENDING
        self._add(entry)
        return Outcome(
            self.log()
            .filter(F.col("release_no") == release_no)
            .select(F.inline("verdicts")),
            {"release_no": release_no, "people": entry.people, "status": entry.status},
            [
                f"{rule_id}: {violations} violations"
                for rule_id, violations in failed_rules.items()
            ],
        )

    def roll_back(
        self, run_time: datetime, label: str | None = None, if_possible: bool = False
    ) -> DataFrame:
        """Roll back to the release that the active one replaced. The next sync updates the store.

        If no such release is retained, raise ValueError or, with ``if_possible``, log a no-op rollback.
        """
        serving_no = self.serving_no()
        target_no = self._entries[serving_no - 1].serving_no if serving_no else None
        if target_no not in self._promoted()[-RETAINED_RELEASES:]:
            if not if_possible:
                raise ValueError("there is no earlier release to go back to")
            target_no = serving_no
        now = to_utc(run_time)
        self._add(
            _ReleaseLogEntry(
                len(self._entries), label, ROLLBACK, target_no, rolled_back_at=now
            )
        )
        return self.log()

    def sync(
        self,
        target: DocumentStore,
        run_time: datetime,
        policy: PushPolicy = PushPolicy(),
    ) -> Outcome:
        """Sync the active release's documents to ``target``, writing only those that differ.

        The first sync after a log entry is recorded on that entry, with complete counts even if it
        was interrupted and resumed.
        """
        documents = self.documents()
        latest = self._entries[-1]
        sync_no = latest.sync_no if self.awaits_sync() else None
        result = self._syncs.push(documents, target, run_time, policy, sync_no=sync_no)
        sync_metadata = self._in_store(documents, is_complete=not result.failures)
        self._synced.replace(sync_metadata.select(*self._synced.read().columns))
        if sync_no:
            count_exprs = (
                F.count_if(F.col("action") == a).alias(name)
                for name, a in _SYNC_ACTIONS.items()
            )
            counts = (
                result.rows.filter(F.isnull("error")).agg(*count_exprs).first().asDict()
            )
            self._save(
                [
                    *self._entries[:-1],
                    _ReleaseLogEntry(**vars(latest) | {"synced": counts}),
                ]
            )
        return result

    def version(self, release_no: int) -> PartitionedPeopleTable:
        """Return a release's canonical table, regardless of the release's status."""
        return PartitionedPeopleTable(
            self._spark, f"{self._folder(release_no)}/{CANONICAL}"
        )

    def documents(self) -> DataFrame:
        """Return the active release's flattened documents."""
        return self._export(self._served()).read()

    def people(self, release_no: int | None = None) -> DataFrame:
        """Return the given or active release's records, with ``sync_metadata`` as of the last sync."""
        people = self.version(
            self._served() if release_no is None else release_no
        ).read()
        metadata = F.col("sync_metadata")
        for name in ("last_synced_at", "sync_hash"):
            metadata = metadata.withField(name, F.col(name))
        joined = people.join(self._synced.read(), KEY, "left").withColumn(
            "sync_metadata", metadata
        )
        return joined.select(*people.columns)

    def expired_folders(self) -> list[str]:
        """Return the folders of promoted releases past the retention limit, which are safe to delete."""
        return [
            self._folder(release_no)
            for release_no in self._promoted()[:-RETAINED_RELEASES]
        ]

    def _in_store(self, documents: DataFrame, is_complete: bool) -> DataFrame:
        """Return the key, hash and sync time of each document that is up to date in the store."""
        state = self._syncs.state.read()
        if is_complete and self._hash_column == "sync_hash":
            return state.withColumnsRenamed(
                {"doc_id": KEY, "content_hash": "sync_hash"}
            )
        compared = sync.compare_with_state(documents, state, self._hash_column)
        return compared.filter(F.col("action") == sync.UNCHANGED)

    def _promoted(self) -> list[int]:
        return [entry.release_no for entry in self._entries if entry.status == PROMOTED]

    def _served(self) -> int:
        if (serving_no := self.serving_no()) is None:
            raise ValueError(f"no release under {self._root} has passed its gate")
        return serving_no

    def _add(self, entry: _ReleaseLogEntry) -> None:
        if entry.serving_no is None:
            entry.synced = dict.fromkeys(_SYNC_ACTIONS, 0)
        else:
            entry.sync_no = self._syncs.next_no()
        self._save([*self._entries, entry])

    def _save(self, entries: list[_ReleaseLogEntry]) -> None:
        self._log.replace(
            create_local_df(self._spark, map(astuple, entries), _LOG_SCHEMA).coalesce(1)
        )
        self._entries = entries

    def _export(self, release_no: int) -> Table:
        return Table(
            self._spark,
            f"{self._folder(release_no)}/{EXPORT}",
            compression=HIGH_COMPRESSION_CODEC,
        )

    def _folder(self, release_no: int) -> str:
        return f"{self._root}/releases/{release_no:06d}"


def release_deliveries(
    releases: ReleaseManager,
    staged_1: DataFrame,
    staged_2: DataFrame,
    files: DataFrame,
    target: DocumentStore,
    run_time: datetime,
    policy: PushPolicy = PushPolicy(),
) -> Outcome:
    """Release an initial build, then each source 2 delivery on top of the active release.

    A delivery with an unreadable file fails. The store is synced after every release attempt. Steps
    already logged are skipped, so the job can be rerun after an interruption or for new deliveries.
    The result contains the release log as its rows, and only this run's failures.
    """
    rules = [*gates.record_rules(merging.BOTH_SOURCES), *gates.IDENTITY_RULES]
    failures = []

    def sync_if_pending() -> None:
        if releases.awaits_sync():
            failures.extend(releases.sync(target, run_time, policy).failures)

    def submit_and_sync(
        label: str, candidate: DataFrame, *extra_rules: gates.GateRule
    ) -> None:
        result = releases.submit(candidate, [*extra_rules, *rules], run_time, label)
        failures.extend(f"{label}: {failure}" for failure in result.failures)
        sync_if_pending()

    sync_if_pending()
    if not releases.has(_FIRST_BUILD):
        submit_and_sync(_FIRST_BUILD, merge_people(staged_1, staged_2, run_time))
    for delivery_date, delivery in deliveries.iter_deliveries(files):
        if releases.has(delivery_date.isoformat()):
            continue
        with_offsets = deliveries.with_row_offsets(delivery)
        parsed = materialize(deliveries.split_files(with_offsets), large_rows=True)
        bad_file_count = parsed.filter(F.col("error").isNotNull()).count()
        base = releases.version(releases.serving_no() or 0).records()
        batch = merge_delivered(
            parsed.dropna(subset="record_no"), staged_1, base, run_time
        )
        submit_and_sync(
            delivery_date.isoformat(),
            batch.applied_to(base),
            gates.readable_files_rule(bad_file_count),
        )
    return Outcome(
        releases.log(), {"expired_folders": releases.expired_folders()}, failures
    )
