"""Directory layout of the data lake."""


class Lake:
    """The paths of all tables, logs and documents under ``root``."""

    def __init__(self, root: str):
        self.root = root = root.rstrip("/")

        self.raw_applications = f"{root}/bronze/applications"
        self.raw_credits = f"{root}/bronze/bureau_credits"
        self.accepted_feed = f"{root}/bronze/feed/accepted"
        self.quarantined_feed = f"{root}/bronze/feed/quarantine"

        self.credits = f"{root}/silver/credits"
        self.silver_applications = f"{root}/silver/applications"
        self.silver_history = f"{root}/silver/history"
        self.gold = f"{root}/gold/applications"
        self.scores = f"{root}/gold/scores"
        self.level_changes = f"{root}/gold/level_changes"

        self.kept_categories = f"{root}/vocabulary/kept_categories.json"
        self.request_layout = f"{root}/vocabulary/request_layout.json"

        self.training_runs = f"{root}/models/runs"
        self.evaluations = f"{root}/models/evaluations"
        self.registry = f"{root}/models/registry"

        self.responses = f"{root}/serving/responses"
        self.rejected_requests = f"{root}/serving/rejected"
        self.captures = f"{root}/serving/captures"

        self.baseline_features = f"{root}/monitoring/baseline/features"
        self.statistics = f"{root}/monitoring/baseline/statistics.json"
        self.constraints = f"{root}/monitoring/baseline/constraints.json"
        self.violations = f"{root}/monitoring/violations"
        self.verdicts = f"{root}/monitoring/verdicts"

        self.stream_checkpoints = f"{root}/streams/checkpoints"
        self.answers = f"{root}/streams/answers"
        self.refused_requests = f"{root}/streams/refused_requests"
        self.hourly_drift = f"{root}/streams/hourly_drift"
        self.file_verdicts = f"{root}/streams/file_verdicts"
        self.retraining_requests = f"{root}/streams/retraining_requests"
        self.retraining_outcomes = f"{root}/streams/retraining_outcomes"
        self.capture_archive = f"{root}/streams/capture_archive"
        self.archived_ids = f"{root}/streams/archived_ids"
        self.quarantined_captures = f"{root}/streams/quarantined_captures"
        self.route_pairs = f"{root}/streams/route_pairs"

    @property
    def updated_tables(self) -> list[str]:
        """Paths of the tables that receive upserts and therefore benefit from periodic compaction."""
        return [
            self.credits,
            self.silver_history,
            self.gold,
            self.scores,
            self.level_changes,
            self.hourly_drift,
        ]
