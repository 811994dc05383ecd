"""Generate small input tables covering the edge cases allowed in the real data.

All data is synthetic, including the hosts and the deliberately corrupted files. Values are sampled from small
pools so that ties, duplicates and boundary cases are common.
"""

import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TRIP_TYPES, make_arrow_table, parquet_bytes, zip_bytes
from triplake.schemas import MONEY_COLUMNS, YELLOW_RAW_TYPES, ZONE_TYPES

NAN, INF = float("nan"), float("inf")
HUGE_ID = 2**40
MONTHS = [
    "2023-01",
    "2023-02",
    "2023-03",
    "2023-12",
    "2024-01",
    "2024-02",
    "2024-03",
    "2024-11",
    "2024-12",
]
DST_TRANSITIONS = {
    "2024-03": datetime(2024, 3, 10, 1, 45),
    "2024-11": datetime(2024, 11, 3, 0, 45),
}
HOSTS = ["https://a.example", "https://b.example", "http://c.example"]

ZONES = [
    (1, "North", "Park", "Core"),
    (2, "North", "Park", "Core"),
    (3, "north ", "Dock", ""),
    (3, "north ", "Dock", ""),
    (4, None, None, None),
    (5, "Île", "Quay", "N/A"),
    (5, "East", 'Quay, "old"', None),
    (None, "South", "Nowhere", "Outer"),
    (HUGE_ID, "South", "Far", "Outer"),
    (77, "West", "Unused", "Outer"),
]
IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, HUGE_ID, 2**32 + 1, -3, None]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    12.5,
    2.5,
    0.0,
    -2.5,
    -10.0,
    1.005,
    0.004,
    0.123456,
    45.01,
    9876543.21,
    NAN,
    INF,
    -INF,
    None,
]
COUNTS = [1.0, 1.0, 2.0, 0.0, 0.9, 1.9, -1.5, 99.0, 7.0, 3e10, NAN, INF, None]
DURATIONS_SECONDS = [
    600,
    600,
    615,
    630,
    630.000001,
    660,
    0.25,
    0,
    -60,
    1800,
    10_800,
    10_800.5,
    86_400,
    400_000,
]
FLAGS = ["Y", "N", "N", "y", " N", "", None]
BASES = ["B01", "b01", " B01 ", "B02", "é1", "\tB01", "", "  ", None]


def write_tables(output_dir, with_rows=True, seed=7):
    """Write all input tables to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    for name, table in {**_build_trip_tables(rng), **_build_web_tables(rng)}.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )


def _random_trip_times(rng, month):
    start = datetime.strptime(month, "%Y-%m")
    end = (start + timedelta(days=32)).replace(day=1)
    common_times = [
        start,
        start + timedelta(days=7),
        start + timedelta(days=21, hours=8),
        end,
        DST_TRANSITIONS.get(month, end),
    ]
    outlier_times = [
        start - timedelta(days=3),
        end + timedelta(days=1),
        start - timedelta(days=80),
        start - timedelta(days=100),
    ]
    base_time = rng.choice(
        common_times * 6
        + outlier_times
        + [datetime(1969, 12, 31, 23, 59), datetime(2087, 5, 6)]
    )
    pickup = base_time + timedelta(
        seconds=rng.choice(
            [0, 0, -1e-6, -30, 15, 30, 60, 91, -900, 900, 1800, 2700.5, 3600]
        )
    )
    dropoff = pickup + timedelta(seconds=rng.choice(DURATIONS_SECONDS))
    return [
        None if rng.random() < 0.03 else timestamp for timestamp in (pickup, dropoff)
    ]


def _random_yellow_trip(rng, month):
    pickup, dropoff = _random_trip_times(rng, month)
    trip = {
        "source_month": month,
        "vendorid": rng.choice([1, 1, 1, 2, 5, None]),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": rng.choice(COUNTS),
        "trip_distance": rng.choice(
            [1.5, 1.5, 1.5, 0.0, -1.0, 100.0, 100.01, NAN, INF, None]
        ),
        "ratecodeid": rng.choice(COUNTS),
        "store_and_fwd_flag": rng.choice(FLAGS),
        "pulocationid": rng.choice(IDS),
        "dolocationid": rng.choice(IDS),
        "payment_type": rng.choice([1, 1, 1, 2, 0, 9, HUGE_ID, None]),
        **{name: rng.choice(AMOUNTS) for name in MONEY_COLUMNS},
    }
    common_values = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 1.5,
        "total_amount": 12.5,
    }
    return trip | common_values if rng.random() < 0.3 else trip


def _build_trip_tables(rng):
    yellow = [_random_yellow_trip(rng, rng.choice(MONTHS)) for _ in range(1500)]
    yellow += rng.choices(yellow, k=100) + [yellow[0]] * 40
    yellow += [
        trip | {"source_month": rng.choice(MONTHS)} for trip in rng.sample(yellow, 60)
    ]
    yellow += [
        trip | {"total_amount": -trip["total_amount"]}
        for trip in rng.sample(yellow, 60)
        if trip["total_amount"]
    ]

    reissues = [
        _random_yellow_trip(rng, "2023-02") | {"revision": 1, "pulocationid": None}
    ]
    for month, revision in [
        ("2024-01", 1),
        ("2024-01", 3),
        ("2023-12", 2),
        ("2025-01", 2),
    ]:
        trips = [
            trip
            for trip in yellow
            if trip["source_month"] == month and trip["pulocationid"] != 4
        ]
        trips = [
            trip | {"tip_amount": 3.0} if rng.random() < 0.1 else trip
            for trip in trips
            if rng.random() < 0.9
        ]
        reissues += [
            trip | {"revision": revision}
            for trip in trips + [_random_yellow_trip(rng, month) for _ in range(20)]
        ]

    def random_fhv_trip():
        month = rng.choice(MONTHS)
        pickup, dropoff = _random_trip_times(rng, month)
        wait_secs = rng.choice([0, 0.5, 120, 300, 600, 601, -5, 9000, None])
        return {
            "source_month": month,
            "hvfhs_license_num": rng.choice(["HV1", "HV1", "hv1", None]),
            "dispatching_base_num": rng.choice(BASES),
            "request_datetime": pickup
            and wait_secs is not None
            and pickup - timedelta(seconds=wait_secs)
            or None,
            "on_scene_datetime": rng.choice([pickup, None]),
            "pickup_datetime": pickup,
            "dropoff_datetime": dropoff,
            **{name: rng.choice(IDS) for name in ("pulocationid", "dolocationid")},
            **{
                name: rng.choice(AMOUNTS)
                for name in ("trip_miles", "base_passenger_fare", "tips", "driver_pay")
            },
            **{
                name: rng.choice(FLAGS)
                for name in ("shared_request_flag", "shared_match_flag")
            },
        }

    green = make_arrow_table(
        [_random_yellow_trip(rng, rng.choice(MONTHS)) for _ in range(200)], TRIP_TYPES
    )
    green = green.rename_columns(
        [name.replace("tpep", "lpep") for name in green.column_names]
    )
    green = green.drop_columns(["airport_fee", "payment_type"]).append_column(
        "ehail_fee", pa.nulls(200, pa.float64())
    )
    fhv_types = {
        "source_month": "string",
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
    }
    fhv_types |= {
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "int",
    }
    return {
        "yellow_trips": make_arrow_table(yellow, TRIP_TYPES),
        "yellow_reissues": make_arrow_table(
            reissues, {"source_month": "string", "revision": "int", **YELLOW_RAW_TYPES}
        ),
        "green_trips": green.append_column(
            "payment_type", pa.array(rng.choices(COUNTS, k=200))
        ),
        "fhv_trips": make_arrow_table([random_fhv_trip() for _ in range(4)], fhv_types),
        "fhvhv_trips": pa.Table.from_pylist([random_fhv_trip() for _ in range(400)]),
        "zone_lookup": make_arrow_table(ZONES, ZONE_TYPES),
    }


def _build_trip_files(rng):
    """Build monthly trip file contents, including valid, schema-drifted and corrupt variants."""
    base_table = make_arrow_table(
        [_random_yellow_trip(rng, "2024-03") for _ in range(40)], YELLOW_RAW_TYPES
    )

    def with_columns(**columns):
        table = base_table.drop_columns(
            [name.lower() for name in columns if name.lower() in YELLOW_RAW_TYPES]
        )
        for name, values in columns.items():
            table = table.append_column(
                name,
                (
                    pa.array(rng.choices(values, k=40))
                    if isinstance(values, list)
                    else values
                ),
            )
        return table

    string_typed = with_columns(
        VendorID=["1", "-2", "1.9", "x", "", "3000000000", None],
        PULocationID=["1", "2", str(HUGE_ID), "n/a"],
        total_amount=["12.5", "1e2", "12,50", "12f", "NaN", "-3", ""],
        tpep_pickup_datetime=[
            "2024-03-10 02:30:00",
            "2024-02-30 01:00:00",
            "2024",
            "unknown",
        ],
    )
    type_drifted = with_columns(
        DOLocationID=[1.0, 2.9, NAN, 1e30],
        Airport_fee=pa.nulls(40),
        fare_amount=[Decimal("7.25"), Decimal("-0.50")],
        store_and_fwd_flag=base_table["store_and_fwd_flag"].dictionary_encode(),
        tpep_dropoff_datetime=base_table["tpep_dropoff_datetime"].cast(
            pa.timestamp("ns", "UTC")
        ),
        district_fee=[True, False],
    )
    valid = parquet_bytes(base_table, row_group_size=15)
    last_group_offset = (
        pq.ParquetFile(pa.BufferReader(valid))
        .metadata.row_group(2)
        .column(0)
        .dictionary_page_offset
    )
    corrupt = valid[:last_group_offset] + b"\xff" * 40 + valid[last_group_offset + 40 :]
    tables = [
        string_typed,
        type_drifted,
        base_table.drop_columns(["airport_fee"]),
        base_table.slice(0, 0),
    ]
    return [
        valid,
        valid,
        *map(parquet_bytes, tables),
        corrupt,
        valid[:-30],
        b"",
        b"<h1>Not found</h1>",
    ]


def _build_zone_files():
    """Build a zone lookup CSV and a ZIP archive for each host."""
    lookups = [
        b'\xef\xbb\xbf"id","b","z","s"\r\n1,"A, b","x ""y""",""\r\n\r\n2,"two\r\nlines",, N/A \r\n2,"a\n\nb",c,d',
        b"\n\nid,b,z,s\n-3,caf\xe9,#z,\\\nx1,a,b,c\n,a,b,c\n4,a\n5,a,b,c,d\n6,a,b,c,\n \n1.0,a,b,c\n"
        b'7,5" x,b,c\n7,a,b,c\n9223372036854775807,a,b,c\n9223372036854775808,a,b,c\n"8",a,b,c\nid,b,z,s\n',
        b"",
    ]
    members = [
        ("d/", b""),
        ("d/a.shp", b"one"),
        ("d/a.shp", b"two"),
        ("empty", b""),
        ("../out", b"x"),
        ("/root", b"x"),
    ]
    members += [
        ("v1..2", b"y"),
        ("_meta/.index", b"z"),
        ("légende.txt", b"e"),
        ("./dot", b"1"),
        ("dot", b"2"),
    ]
    members += [
        ("in.zip", zip_bytes([("inner", b"i")])),
        ("d/..", b"x"),
        ("shape.gz", b"not gzip"),
    ]
    uncompressed = zip_bytes(
        [("fine", b"ok"), ("hurt", b"payload")], zipfile.ZIP_STORED
    )
    bad_crc_archive = uncompressed.replace(b"payload", b"pAyload")
    return zip(
        lookups,
        [zip_bytes(members), bad_crc_archive, zip_bytes([("d/a.shp", b"three")])],
    )


def _build_web_tables(rng):
    bodies, files = _build_trip_files(rng), {}
    for host, (lookup, archive) in zip(HOSTS, _build_zone_files()):
        files |= {
            f"{host}/misc/zones.csv": (200, lookup),
            f"{host}/misc/zones.zip": (200, archive),
        }
        for directory in ("data", "trip_data/revised"):
            for dataset in ("yellow", "yellow", "green"):
                for month in rng.sample([*MONTHS, "2024-13"], 6):
                    status = rng.choice([200] * 9 + [204, 399, 400, 503])
                    files[f"{host}/{directory}/{dataset}_tripdata_{month}.parquet"] = (
                        status,
                        rng.choice(bodies),
                    )
    files |= {
        "https://a.example/gone.csv": (404, b"x"),
        "https://a.example/none.zip": (200, zip_bytes([])),
    }
    files |= {
        f"https://a.example/{name}": (200, b"x")
        for name in ("_1.parquet", "f/_1.parquet", "a_.parquet", "f/a_.parquet")
    }

    edge_case_links = [
        "",
        "/yellow_tripdata_2023-02.parquet",
        "yellow_tripdata_2023-01.parquet",
        " yellow_tripdata_2023-03.parquet",
    ]
    edge_case_links += [
        "https://dead.example/yellow_tripdata_2024-02.parquet",
        "HTTP://a.example/",
        "x?a=1&amp;b=2",
    ]
    anchors = ['<a href="{}">x</a>'] * 8 + [
        "<A class=f HREF='{}\t'>",
        '<a title="a > b" data-href="/n"\n href = "{}&nbsp;">',
    ]
    anchors += [
        '<a href=" {}">',
        '<a href="{}  ">',
        '<a href="{}?v=1">',
        '<!-- <a href="{}"> -->',
        '<link href="{}">',
    ]
    anchors += [
        "<script>'<a href=\"{}\">'</script>",
        "<img alt='<a href=\"{}\">'>",
        '<a href="{}\N{EM SPACE}">',
    ]
    pages = []
    for page_id in range(1, 16):
        host = rng.choice(HOSTS)
        links = rng.choices(
            [url for url in files if url.startswith(host)] * 3 + edge_case_links, k=25
        )
        html = "".join(
            rng.choice(anchors).format(link.replace("_", rng.choice(["_", "&#95;"])))
            for link in links
        )
        pages.append(
            (
                page_id,
                f"{host}/index",
                datetime(2024, 3, 10, rng.randint(1, 4), 30),
                html,
            )
        )
    pages += [
        (16, "https://a.example/index", datetime(2023, 1, 1), ""),
        (17, "http://c.example/index", datetime(2025, 1, 1), None),
    ]

    ingest_requests = [
        (
            request_id,
            rng.choice([*range(1, 18), 1, 1, 1, 99, None]),
            rng.choice(
                ["raw/a"] * 6 + ["raw/b", "raw/b/", "", "/abs", "raw/../up", None]
            ),
            rng.choice(
                ["yellow_tripdata"] * 6
                + ["green_tripdata", "tripdata", "yellow.tripdata", "", None]
            ),
            rng.choice(["2023", "2024"] * 4 + ["202.", None]),
            rng.choice([None] * 6 + ["01", "02", "03", "12", "13", "3", ""]),
        )
        for request_id in rng.sample(range(1000), 150)
    ]
    lookup_urls = [f"{host}/misc/zones.csv" for host in HOSTS] * 3 + [
        "https://a.example/gone.csv",
        "nowhere",
        None,
    ]
    archive_urls = [f"{host}/misc/zones.zip" for host in HOSTS] * 2 + [
        "https://a.example/none.zip",
        lookup_urls[0],
        "nowhere",
        None,
    ]
    prefixes = ["geo/a", "geo/a", "geo/b", "geo/c", "geo/d", "..", "", None]
    geo_requests = [
        (
            i,
            rng.choice(lookup_urls),
            rng.choice(archive_urls),
            *rng.choices(prefixes, k=2),
        )
        for i in range(60)
    ]

    def make_table(rows, *string_columns, **column_types):
        return make_arrow_table(
            rows, {**column_types, **dict.fromkeys(string_columns, "string")}
        )

    return {
        "remote_files": make_table(
            [(url, *response) for url, response in files.items()],
            url="string",
            http_status="int",
            content="binary",
        ),
        "index_pages": make_table(
            pages,
            "html",
            page_id="bigint",
            page_url="string",
            fetched_at="timestamp_ntz",
        ),
        "ingest_requests": make_table(
            ingest_requests,
            "key_prefix",
            "trip_type",
            "trip_year",
            "trip_month",
            request_id="bigint",
            page_id="bigint",
        ),
        "geo_requests": make_table(
            geo_requests,
            "lookup_url",
            "archive_url",
            "key_prefix",
            "shape_prefix",
            request_id="bigint",
        ),
    }
