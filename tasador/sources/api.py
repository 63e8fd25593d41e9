"""Search API as a Spark data source: result pages fetched on executors.

``spark.read.format("listing_search")`` returns one row per fetched page,
in the same layout as the landed page table (run_id, search_location_id,
page_num, fetched_at, http_status, body).  The paging rule (pages 1 to
totalPages, stop at the first failure) is then applied with
``tasador.sources.pages.kept_pages``, exactly as for landed pages.

Search locations are dealt to a few readers.  A reader asks for page 1 of a
location, learns the page count from it and goes on to the last page or the
first failure, so each page is asked for once.  All readers together send one
request per ``pause_seconds``: the time is cut into slots of that length, the
slots go round among the readers, and a reader sends only at the start of one
of its own.  That needs no contact between readers, only clocks that agree.

The transport is HTTP(S) for a real endpoint, or a folder of saved pages
(``<folder>/<location_id>/page_<n>.json``) for offline runs and tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_TABLE_SCHEMA = "run_id bigint, search_location_id string, page_num bigint, fetched_at timestamp, http_status int, body string"

# Request filters every search sends: sales, by relevance, 40 per page,
# published in the last month, Spanish site and locale.
SEARCH_FILTERS = {
    "operation": "sale",
    "order": "relevance",
    "maxItems": "40",
    "sinceDate": "M",
    "location": "es",
    "locale": "es",
}
API_KEY_ENV = "LISTING_API_KEY"
# Headers by which the API's gateway knows the caller and the service asked for.
KEY_HEADER = "x-rapidapi-key"
HOST_HEADER = "x-rapidapi-host"


@dataclass
class Reader(InputPartition):
    """The searches of one reader: (location id, name, pages to fetch or None for all of them)."""

    number: int
    readers: int
    searches: tuple[tuple[str, str, tuple[int, ...] | None], ...]


def wait_for_slot(reader: int, readers: int, pause: float, now: Callable[[], float] = time.time, sleep: Callable[[float], None] = time.sleep) -> None:
    """Sleep until the next slot of this reader begins; slot n of length ``pause`` belongs to reader n modulo ``readers``."""
    if pause <= 0:
        return
    moment = now()
    slot = int(moment // pause) + 1
    slot += (reader - slot) % readers
    while moment < slot * pause:
        sleep(slot * pause - moment)
        moment = now()


def _fetch(endpoint: str, location_id: str, location_name: str, page: int, timeout: float, key_env: str) -> tuple[int | None, str | None]:
    """One page: (status, body).  A timeout or connection error gives (None, None)."""
    if endpoint.startswith("file://") or os.path.isdir(endpoint):
        folder = endpoint[len("file://") :] if endpoint.startswith("file://") else endpoint
        base = os.path.join(folder, location_id, f"page_{page}")
        if os.path.exists(base + ".status"):
            with open(base + ".status", encoding="utf-8") as fh:
                code = fh.read().strip()
            return (int(code), json.dumps({"message": "error", "code": int(code)})) if code else (None, None)
        if not os.path.exists(base + ".json"):
            return 404, json.dumps({"message": "not found", "code": 404})
        with open(base + ".json", encoding="utf-8") as fh:
            return 200, fh.read()
    params = dict(SEARCH_FILTERS, locationId=location_id, locationName=location_name, numPage=str(page))
    request = urllib.request.Request(
        endpoint + "?" + urllib.parse.urlencode(params),
        headers={KEY_HEADER: os.environ.get(key_env, ""), HOST_HEADER: urllib.parse.urlsplit(endpoint).netloc},
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError):
        return None, None


def _total_pages(body: str | None) -> int:
    try:
        value = json.loads(body or "{}").get("totalPages")
        return max(int(float(value)), 1) if value is not None else 1
    except (ValueError, TypeError, AttributeError):
        return 1


class ListingSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.locations = json.loads(options["locations"])
        self.run_id = int(options.get("run_id", "0"))
        self.pause = float(options.get("pause_seconds", "0.5"))
        self.timeout = float(options.get("timeout_seconds", "30"))
        self.readers = int(options.get("readers", "4"))
        self.on_error = options.get("on_error", "stop")
        self.key_env = options.get("api_key_env", API_KEY_ENV)
        self.only_pages = json.loads(options["only_pages"]) if options.get("only_pages") else None

    def partitions(self):
        names = {loc["location_id"]: loc["location_name"] for loc in self.locations}
        searches = [(i, name, None) for i, name in names.items()]
        if self.only_pages is not None:
            searches = [(i, names.get(i, i), tuple(sorted({int(p) for p in pages}))) for i, pages in self.only_pages.items()]
        readers = max(1, min(self.readers, len(searches)))
        return [Reader(n, readers, tuple(searches[n::readers])) for n in range(readers)]

    def read(self, partition: Reader):
        for location_id, name, listed in partition.searches:
            pages = iter(listed) if listed is not None else itertools.count(1)
            last = None
            for page in pages:
                if last is not None and page > last:
                    break
                wait_for_slot(partition.number, partition.readers, self.pause)
                status, body = _fetch(self.endpoint, location_id, name, page, self.timeout, self.key_env)
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                if status != 200 and self.on_error == "raise":
                    raise RuntimeError(f"page {page} of {location_id} failed with status {status}")
                yield (self.run_id, location_id, page, fetched, status, body)
                if status != 200:
                    break
                if listed is None and page == 1:
                    last = _total_pages(body)


class ListingSearchSource(DataSource):
    """Data source ``listing_search``: options endpoint, locations (JSON list), run_id, pause_seconds."""

    @classmethod
    def name(cls) -> str:
        return "listing_search"

    def schema(self) -> str:
        return PAGE_TABLE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ListingSearchReader(self.options)


def read_search_pages(
    spark: SparkSession,
    endpoint: str,
    locations: list[dict],
    run_id: int = 0,
    pause_seconds: float = 0.5,
    on_error: str = "stop",
    readers: int = 4,
    only_pages: dict[str, list[int]] | None = None,
) -> DataFrame:
    """Fetch the result pages of ``locations`` ({location_id, location_name}) as a page table.

    With ``only_pages`` ({location_id: [page numbers]}) exactly those pages
    are fetched and no others, as a restart after a failed run needs.
    """
    spark.dataSource.register(ListingSearchSource)
    reader = spark.read.format("listing_search")
    if only_pages is not None:
        reader = reader.option("only_pages", json.dumps({k: list(v) for k, v in only_pages.items()}))
    return (
        reader.option("endpoint", endpoint)
        .option("locations", json.dumps(locations))
        .option("run_id", str(run_id))
        .option("pause_seconds", str(pause_seconds))
        .option("on_error", on_error)
        .option("readers", str(readers))
        .load()
    )
