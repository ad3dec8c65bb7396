"""Log of the deliveries loaded into a lake's arrival tables, with their source paths.

The log is an append-only directory of small, sequentially numbered files in the lake, one per
build, append or withdrawal. A build resets the list of loaded deliveries.
"""

import json
from dataclasses import asdict, dataclass

from landfall.sources import filesystem
from landfall.sources.lake import Lake

LOG_FOLDER = "_deliveries"
BUILT = "built"
APPENDED = "appended"
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class Delivery:
    """A named batch of arrival records. ``path`` is None if they were not read from files."""

    name: str
    path: str | None = None
    records: int | None = None


class DeliveryLog:
    """A lake's delivery history, with ``events`` as ordered ``(action, delivery)`` pairs."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._folder = filesystem.child(lake.root, LOG_FOLDER)
        names = filesystem.list_names(self._spark, self._folder)
        self.events = [self._read(name) for name in names if name.endswith(".json")]

    def loaded(self) -> list[Delivery]:
        """Return the currently loaded deliveries, in load order."""
        deliveries = []
        for action, delivery in self.events:
            if action == BUILT:
                deliveries = [delivery]
            elif action == WITHDRAWN:
                deliveries = [
                    other for other in deliveries if other.name != delivery.name
                ]
            elif delivery not in deliveries:
                deliveries.append(delivery)
        return deliveries

    def record(self, action: str, delivery: Delivery) -> None:
        """Append an event to the log. If two writers append concurrently, one fails."""
        path = filesystem.child(self._folder, f"{len(self.events) + 1:010d}.json")
        event = {"action": action, **asdict(delivery)}
        filesystem.write_text_atomic(self._spark, path, json.dumps(event))
        self.events.append((action, delivery))

    def _read(self, name: str) -> tuple[str, Delivery]:
        event = json.loads(
            filesystem.read_text(self._spark, filesystem.child(self._folder, name))
        )
        return event.pop("action"), Delivery(**event)
