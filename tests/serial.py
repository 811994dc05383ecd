"""Serial reference implementations of page and file processing, written for clarity, to validate the Spark jobs."""

import csv
import hashlib
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from itertools import pairwise, takewhile

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import read_table
from triplake.schemas import YELLOW_COLUMN_MAPPINGS, YELLOW_RAW_TYPES


def extract_hrefs(html):
    """Extract a page's anchor hrefs using the standard library's HTML parser."""
    hrefs = []

    class LinkExtractor(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a" and "href" in dict(attributes):
                hrefs.append(dict(attributes)["href"] or "")

    LinkExtractor().feed(html or "")
    return hrefs


def parse_zone_records(content):
    """Parse the valid zone records from CSV bytes using the standard library's reader."""
    text = content.decode("utf-8-sig", "replace")
    records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ][1:]
    valid_records = [
        record
        for record in records
        if len(record) == 4 and re.fullmatch(r"[+-]?[0-9]+", record[0])
    ]
    return [
        (int(key), *(label or None for label in labels))
        for key, *labels in valid_records
        if -(2**63) <= int(key) < 2**63
    ]


def _is_safe_path(path):
    return not path.startswith("/") and ".." not in path.split("/")


def _size_and_md5(content):
    return len(content), hashlib.md5(content).hexdigest()


def _try_read_parquet(content):
    try:
        return pq.ParquetFile(io.BytesIO(content)).read()
    except (pa.ArrowException, OSError):
        return None


def _members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (entry.filename, archive.read(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except zipfile.BadZipFile:
        return None


def _convert(value, data_type):
    try:
        if value is None or data_type == "string":
            return value
        if data_type == "timestamp_ntz" and isinstance(value, str):
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        if data_type == "timestamp_ntz":
            return value.replace(tzinfo=None)
        if data_type == "double":
            return float(value)
        limit = 2**31 if data_type == "int" else 2**63
        return int(value) if -limit <= int(value) < limit else None
    except (ValueError, OverflowError):
        return None


def _conform_rows(table):
    rows = table.rename_columns(
        [name.lower() for name in table.column_names]
    ).to_pylist()
    return [
        {
            field.name: _convert(row.get(field.source), field.type)
            for field in YELLOW_COLUMN_MAPPINGS
        }
        for row in rows
    ]


def _filter_links(links, trip_type, year, month=None):
    name_pattern = re.escape(f"{trip_type}_{year}-") + (
        "[0-9]{2}" if month is None else re.escape(month)
    )
    return [
        link.strip()
        for link in links
        if re.fullmatch(rf"(?s).+{name_pattern}\.parquet\s?", link)
    ]


class SerialReference:
    """Compute expected results from the pages and files in a directory of input tables.

    Each public method produces the expected rows for the query of the same name.
    """

    def __init__(self, data_dir):
        self._data_dir = data_dir
        self._pages = sorted(
            read_table(data_dir, "index_pages"),
            key=lambda page: (page["fetched_at"], page["page_id"]),
        )
        self._links = {
            page["page_id"]: extract_hrefs(page["html"]) for page in self._pages
        }
        files = read_table(data_dir, "remote_files")
        self._status = {file["url"]: file["http_status"] for file in files}
        self._served = {
            file["url"]: file["content"] for file in files if file["http_status"] < 400
        }

    def page_links(self):
        return [
            (page_id, pos, href)
            for page_id, links in self._links.items()
            for pos, href in enumerate(links)
        ]

    def period_links(self):
        for page_id, links in self._links.items():
            for pos, url in enumerate(_filter_links(links, "yellow_tripdata", "2023")):
                yield page_id, pos, url, "raw/yellow_tripdata/" + url.split("_")[-1]

    def parquet_file_links(self):
        page_ids_by_href = defaultdict(list)
        for page_id, _, href in self.page_links():
            if href.endswith(".parquet"):
                page_ids_by_href[href].append(page_id)
        return [
            (
                href,
                "yellow_tripdata" in href,
                href.split("/")[-1],
                len(page_ids),
                len(set(page_ids)),
            )
            for href, page_ids in page_ids_by_href.items()
        ]

    def published_month_gaps(self):
        months_by_series = defaultdict(set)
        for page_url, url in self._sightings():
            if name_match := re.fullmatch(
                r"(.+)_([0-9]{4})-(0[1-9]|1[0-2])\.parquet", url.split("/")[-1]
            ):
                months_by_series[page_url, name_match[1]].add(
                    int(name_match[2]) * 12 + int(name_match[3]) - 1
                )
        for series, months in months_by_series.items():
            for prev_month, next_month in pairwise(sorted(months)):
                if missing := [
                    f"{month // 12}-{month % 12 + 1:02}"
                    for month in range(prev_month + 1, next_month)
                ]:
                    yield *series, missing[0], missing[-1], len(missing)

    def link_fetch_report(self):
        page_counts = Counter(
            url
            for links in self._links.values()
            for url in {link.strip() for link in links}
        )
        for url in filter(re.compile("https?://").match, page_counts):
            if url in self._served:
                yield url, page_counts[url], "ok", self._status[url], *_size_and_md5(
                    self._served[url]
                )
            elif url in self._status:
                yield url, page_counts[url], "http_error", self._status[url], None, None
            else:
                yield url, page_counts[url], "unreachable", None, None, None

    def first_link_download_check(self):
        for page_id, links in self._links.items():
            for href in [
                link
                for link in links
                if link.endswith(".parquet") and "yellow_tripdata" in link
            ][:1]:
                status = self._status.get(href)
                table = _try_read_parquet(self._served[href]) if status == 200 else None
                yield page_id, href, href.split("/")[-1], status, status == 200, (
                    None if table is None else table.num_rows
                )

    def landing_incremental_sync(self):
        latest_snapshots = {page["page_url"]: page for page in self._pages}
        for (page_url, url), snapshots in self._sightings().items():
            state = (
                "new"
                if snapshots[0] is latest_snapshots[page_url]
                else (
                    "kept"
                    if snapshots[-1] is latest_snapshots[page_url]
                    else "delisted"
                )
            )
            yield page_url, url, state, (
                len(self._served[url]) if url in self._served else None
            )

    def stream_link_discovery(self):
        for key, snapshots in self._sightings().items():
            yield *key, len(snapshots), snapshots[0]["fetched_at"], snapshots[-1][
                "fetched_at"
            ], snapshots[0]["page_id"]

    def ingest_request_outcomes(self):
        for request, outcome, urls, fetched in self._trip_requests():
            n_bytes = sum(len(self._served[url]) for url in fetched)
            yield request["request_id"], outcome, len(urls), len(fetched), n_bytes, (
                urls[len(fetched) :] or [None]
            )[0]

    def ingest_trip_files(self):
        ingested_files = {}
        for request, _, _, fetched in self._trip_requests():
            for url in fetched:
                key = "/".join(
                    [request["key_prefix"], request["trip_type"], url.split("_")[-1]]
                )
                ingested_files[key] = (
                    request["request_id"],
                    url,
                    *_size_and_md5(self._served[url]),
                )
        return [
            (key, *metadata)
            for key, metadata in ingested_files.items()
            if _is_safe_path(key)
        ]

    def ingest_zone_data(self):
        ingested_files = {}
        for request in self._in_order("geo_requests"):
            if None in request.values() or request["lookup_url"] not in self._served:
                continue
            key = "/".join(
                [
                    request["key_prefix"],
                    "taxi_zone_lookup",
                    request["lookup_url"].split("/")[-1],
                ]
            )
            ingested_files[key] = (
                "lookup",
                request["request_id"],
                *_size_and_md5(self._served[request["lookup_url"]]),
            )
            for path, content in (
                _members(self._served.get(request["archive_url"], b"")) or []
            ):
                if _is_safe_path(path):
                    ingested_files[f"{request['shape_prefix']}/{path}"] = (
                        "member",
                        request["request_id"],
                        *_size_and_md5(content),
                    )
        return [
            (key, *metadata)
            for key, metadata in ingested_files.items()
            if _is_safe_path(key)
        ]

    def ingest_problem_log(self):
        log_rows = set()
        for request, outcome, urls, fetched in self._trip_requests():
            keys = {
                url: "/".join(
                    [request["key_prefix"], request["trip_type"], url.split("_")[-1]]
                )
                for url in fetched
            }
            errors = [
                ("unsafe_path", url, None)
                for url, key in keys.items()
                if not _is_safe_path(key)
            ]
            if outcome not in ("ingested", "no_data"):
                errors.append(
                    self._failure(urls[len(fetched)]) if urls else (outcome, None, None)
                )
            log_rows.update(
                ("trips", request["request_id"], *error) for error in errors
            )
        for request in self._in_order("geo_requests"):
            log_rows.update(
                ("zones", request["request_id"], *error)
                for error in self._zone_problems(request)
            )
        return log_rows

    def archive_members(self):
        for url, content in self._files(r"\.zip"):
            if (members := _members(content)) is None:
                yield url, None, None, None, None, "unreadable"
            for pos, (path, member) in enumerate(members or []):
                yield url, pos, path, *_size_and_md5(member), (
                    "ok" if _is_safe_path(path) else "unsafe_path"
                )

    def zone_csv_load(self):
        return [
            (url, *record)
            for url, content in self._files(r"\.csv")
            for record in parse_zone_records(content)
        ]

    def file_schema_drift(self):
        type_mapping = {
            "int32": "int",
            "int64": "bigint",
            "double": "double",
            "string": "string",
            "timestamp": "timestamp",
        }
        for url, table in self._yellow_files():
            if table is None:
                yield url, None, None, None, "unreadable"
                continue
            for name in YELLOW_RAW_TYPES.keys() - {
                name.lower() for name in table.column_names
            }:
                yield url, name, None, None, "missing"
            for field in table.schema:
                actual_type = type_mapping.get(
                    str(getattr(field.type, "value_type", field.type)).split("[")[0],
                    "other",
                )
                expected_type = YELLOW_RAW_TYPES.get(
                    field.name.lower(), ""
                ).removesuffix("_ntz")
                yield url, field.name.lower(), field.name, actual_type, {
                    "": "extra",
                    actual_type: "same",
                }.get(expected_type, "retyped")

    def published_file_inventory(self):
        files_by_type_and_month = defaultdict(list)
        for url, content in self._files(r"/[^/]+_\d{4}-\d\d\.parquet"):
            files_by_type_and_month[url.split("/")[-1][:-16], url[-15:-8]].append(
                content
            )
        for key, contents in files_by_type_and_month.items():
            row_counts = [
                table.num_rows
                for table in map(_try_read_parquet, contents)
                if table is not None
            ]
            yield *key, len(contents), len(contents) - len(
                row_counts
            ), row_counts.count(0), sum(map(len, contents)), sum(row_counts)

    def conform_drifted_files(self):
        readable_files = [
            (url, table) for url, table in self._yellow_files() if table is not None
        ]
        return [
            (url, url[-15:-8], *trip.values())
            for url, table in readable_files
            for trip in _conform_rows(table)
        ]

    def lake_end_to_end(self):
        zone_key_counts = Counter(
            zone["locationid"] for zone in read_table(self._data_dir, "zone_lookup")
        )
        del zone_key_counts[None]
        trips_by_month = defaultdict(list)
        for url in {
            url
            for links in self._links.values()
            for url in _filter_links(links, "yellow_tripdata", "2024")
        }:
            table = _try_read_parquet(self._served.get(url, b""))
            if table is not None and YELLOW_RAW_TYPES.keys() <= {
                name.lower() for name in table.column_names
            }:
                for trip in _conform_rows(table):
                    trips_by_month[url[-15:-8]] += [trip] * (
                        zone_key_counts[trip["pulocationid"]]
                        * zone_key_counts[trip["dolocationid"]]
                    )
        for month, trips in trips_by_month.items():
            intervals = [
                (trip["pickup_datetime"], trip["dropoff_datetime"]) for trip in trips
            ]
            pickup_hours = [
                start.hour for start, end in intervals if start and end and end > start
            ]
            amounts = [
                Decimal(str(trip["total_amount"]))
                for trip in trips
                if 0 < (trip["total_amount"] or 0) < math.inf
            ]
            revenue = (
                float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
                if amounts
                else None
            )
            if trips:
                yield month, len(trips), len(pickup_hours), len(
                    set(pickup_hours)
                ), revenue

    def _failure(self, url):
        return (
            "http_error" if url in self._status else "unreachable",
            url,
            self._status.get(url),
        )

    def _zone_problems(self, request):
        lookup_url = request["lookup_url"]
        archive_url = request["archive_url"]
        if None in request.values():
            return [("invalid", None, None)]
        if lookup_url not in self._served:
            return [self._failure(lookup_url)]
        key = "/".join(
            [request["key_prefix"], "taxi_zone_lookup", lookup_url.split("/")[-1]]
        )
        errors = [] if _is_safe_path(key) else [("unsafe_path", lookup_url, None)]
        if archive_url not in self._served:
            return [*errors, self._failure(archive_url)]
        if (members := _members(self._served[archive_url])) is None:
            return [*errors, ("bad_archive", archive_url, None)]
        unsafe_paths = (
            path
            for path, _ in members
            if not (
                _is_safe_path(path)
                and _is_safe_path(f"{request['shape_prefix']}/{path}")
            )
        )
        return errors + [("unsafe_path", path, None) for path in unsafe_paths]

    def _files(self, suffix_pattern):
        return [
            (url, content)
            for url, content in self._served.items()
            if re.search(rf"{suffix_pattern}\Z", url)
        ]

    def _yellow_files(self):
        return [
            (url, _try_read_parquet(content))
            for url, content in self._files(r"yellow_tripdata_\d{4}-\d\d\.parquet")
        ]

    def _sightings(self):
        """Map each (page URL, data file URL) pair to the page snapshots that list the file, oldest first."""
        snapshots_by_link = defaultdict(list)
        for page in self._pages:
            for url in {link.strip() for link in self._links[page["page_id"]]}:
                if url.endswith(".parquet"):
                    snapshots_by_link[page["page_url"], url].append(page)
        return snapshots_by_link

    def _in_order(self, table_name):
        return sorted(
            read_table(self._data_dir, table_name),
            key=lambda request: request["request_id"],
        )

    def _trip_requests(self):
        for request in self._in_order("ingest_requests"):
            if any(
                request[name] is None
                for name in ("page_id", "key_prefix", "trip_type", "trip_year")
            ):
                yield request, "invalid", [], []
            elif request["page_id"] not in self._links:
                yield request, "no_page", [], []
            else:
                filter_args = (
                    request[name] for name in ("trip_type", "trip_year", "trip_month")
                )
                urls = _filter_links(self._links[request["page_id"]], *filter_args)
                fetched = list(takewhile(self._served.__contains__, urls))
                yield request, (
                    "no_data"
                    if not urls
                    else "ingested" if fetched == urls else "failed"
                ), urls, fetched
