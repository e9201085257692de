"""The directory layout of a project's job outputs."""

from dataclasses import dataclass

from gatelag.sources import storage


@dataclass(frozen=True)
class Layout:
    """The standard output paths under a project's root directory."""

    root: str

    def table(self, name: str) -> str:
        """Return the path of a table, such as `cleaned`, `model_ready` or `predictions`."""
        return storage.join(self.root, "tables", name)

    def model(self, model_key: str) -> str:
        """Return the path of a saved model."""
        return storage.join(self.root, "models", model_key)

    def report(self, name: str) -> str:
        """Return a JSON report's path: `cleaning`, `training`, `dashboard` or `explanation`."""
        return storage.join(self.root, "reports", f"{name}.json")

    def export(self, name: str) -> str:
        """Return the path of a small CSV export stored alongside the reports."""
        return storage.join(self.root, "reports", name)

    def view(self, name: str) -> str:
        """Return the path of a small CSV table that the dashboard displays directly."""
        return storage.join(self.root, "dashboard", name)

    def receipt(self, stage: str) -> str:
        """Return the path of the manifest recording a completed stage's inputs and settings."""
        return storage.join(self.root, "receipts", f"{stage}.json")

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return storage.join(self.root, "checkpoints", stream)
