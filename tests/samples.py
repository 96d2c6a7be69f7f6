"""Synthetic test data: single-row builders and a generator for a full edge-case dataset.

All names, texts, phone numbers and malformed response bodies here are fake.
"""

import csv
import io
import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from platewise.schemas import SNAPSHOT_LAYOUTS
from tests.support import write_rows

NOW = datetime(2024, 7, 1)

# 02:30 on this date falls in the DST gap of the test session's time zone.
RUN_TIME = datetime(2024, 3, 10, 2, 30)

NAN = float("nan")
CITIES = ["Lyon", "Saint-Étienne", "Bay 50% + [old]"]
NAMES = [
    None,
    "",
    "Café Nord",
    "CAFÉ NORD",
    "Cafe Nord",
    "Café Nord!",
    "Chez Ana",
    "Chez Anna",
    "p1",
    "N/A",
    "寿司 🍣",
]
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "not BAD at all",
    "The badge was amazing, the SERVICE poor.",
    'She said "perfect",\nthen left\\',
    "\tpadded dish 🍜 ",
    "x" * 49,
    "y" * 50,
    "Très bon repas, cuisine soignée. " * 7,
]
COLLECTION_DATES = [
    None,
    "unknown",
    "2024",
    "24/06/2024 08:09",
    "2024-03-10T02:30:00.5",
    "2024-06-01 10:00:00",
]

_response_ids = itertools.count(1)


def make_listing(
    place_id="p", name="Chez Ana", rating=4.0, city="Lyon", **overrides
) -> dict:
    return {
        "place_id": place_id,
        "name": name,
        "rating": rating,
        "city": city,
        **overrides,
    }


def review(
    rating=5, place_id="p", restaurant_name="Chez Ana", city="Lyon", **overrides
) -> dict:
    return {
        "rating": rating,
        "place_id": place_id,
        "restaurant_name": restaurant_name,
        "city": city,
        **overrides,
    }


def observation(observation_id, day, place_id="p", rating=4.0, **overrides) -> dict:
    observed_at = RUN_TIME + timedelta(days=day)
    row = {
        "observation_id": observation_id,
        "snapshot_ts": observed_at,
        "arrived_at": observed_at,
    }
    return {**make_listing(place_id, rating=rating), **row, **overrides}


def invocation(invocation_id, offset_seconds, is_error=True, **overrides) -> dict:
    started_at = RUN_TIME + timedelta(seconds=offset_seconds)
    row = {
        "invocation_id": invocation_id,
        "ts": started_at,
        "arrived_at": started_at,
        "is_error": is_error,
    }
    return {
        "function_name": "collector",
        "trigger_source": "scheduled",
        **row,
        **overrides,
    }


def make_response(endpoint: str, body, **overrides) -> dict:
    """Build a raw API response row with a sequential ID. The body is serialized as JSON unless it is a string or None."""
    return {
        "response_id": next(_response_ids),
        "collector": "standard",
        "city": "Lyon",
        "country": "France",
        "snapshot_ts": RUN_TIME,
        "received_at": RUN_TIME,
        "endpoint": endpoint,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def search(hits: str | list, query_idx=0, page=1, token=None, **overrides) -> dict:
    """Build a successful place search page. `hits` accepts the shorthand `id/name id/name`, with `-` for a missing field."""
    if isinstance(hits, str):
        parsed_hits = (
            zip(("place_id", "name"), hit.split("/")) for hit in hits.split()
        )
        hits = [
            {field: value for field, value in hit if value != "-"}
            for hit in parsed_hits
        ]
    body = {"status": "OK", "next_page_token": token, "results": hits}
    return make_response(
        "place_search", body, query_idx=query_idx, page=page, **overrides
    )


def make_details_response(request_id: str, result: dict | None, **overrides) -> dict:
    return make_response(
        "place_details",
        {"status": "OK", "result": result},
        request_id=request_id,
        **overrides,
    )


def strategies(*quotas: int) -> list[dict]:
    return [
        {
            "query_idx": index,
            "search_strategy": f"Strategy {index}",
            "expected_rating_range": "3-4",
            "quota": quota,
        }
        for index, quota in enumerate(quotas)
    ]


def to_csv_text(columns: list[str], rows: list[dict], line_terminator="\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_snapshot_file(
    file_name: str, content: str | list[dict] = "", city="Lyon", day=0.0
) -> dict:
    """Build a `snapshot_files` row. Rows passed as `content` are serialized as CSV, with the layout inferred from the file name."""
    if not isinstance(content, str):
        content = to_csv_text(
            SNAPSHOT_LAYOUTS[tuple(file_name.split("_")[:2])], content
        )
    return {
        "path": f"{city}/{file_name}",
        "city": city,
        "file_name": file_name,
        "modified_at": NOW + timedelta(days=day),
        "size_bytes": len(content.encode()),
        "content": content,
    }


class EdgeCaseGenerator:
    """Generate random tables from small value pools so that nulls, duplicates, ties and boundary values all occur."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def with_gaps(self, **fields) -> dict:
        """Return the fields with some randomly omitted and others set to null."""
        included_names = (name for name in fields if self.random.random() > 0.1)
        return {
            name: fields[name] if self.random.random() > 0.1 else None
            for name in included_names
        }

    def id(self):
        return self.pick(None, None, None, "", *(f"p{i}" for i in range(25)))

    def rating(self):
        return self.pick(
            None, NAN, -1.0, 0.0, 2.9, 3.0, 3.5, 4.0, 4.2, 4.25, 4.5, 5.0, 7.3
        )

    def coordinates(self) -> dict:
        latitude, longitude = self.pick((45.0, 0.0), (-17.0, 180.0), (89.999, 20.0))
        latitude += self.random.uniform(-0.001, 0.001)
        longitude = (longitude + self.random.uniform(-0.002, 0.002) + 180) % 360 - 180
        point = self.pick(
            *[(latitude, longitude)] * 8,
            (45.0, 0.0),
            (None, longitude),
            (95.0, 0.0),
            (NAN, 0.0),
        )
        return dict(zip(("latitude", "longitude"), point))

    def phone(self):
        return self.pick(
            None, "", "12-34", f"+999 (555) 01{self.random.randrange(60):02d}"
        )

    def restaurant(self) -> dict:
        return make_listing(
            self.id(),
            self.pick(*NAMES),
            self.rating(),
            self.pick(*CITIES),
            user_ratings_total=self.pick(None, -3, 0, 19, 20, 100, 500),
            price_level=self.pick(None, 0, 1, 2, 3, 4, 9),
            formatted_address=self.pick(None, "1 rue A", "2 rue B, bis"),
            formatted_phone_number=self.phone(),
            website=self.pick(None, "https://a.example/"),
            types=self.pick(
                None, "", "bar, restaurant", "barber", "food", "Restaurant"
            ),
            primary_type=self.pick(None, "bar", "restaurant"),
            opening_hours=self.pick(None, "[]", "['Monday: 9-17']"),
            search_strategy=self.pick(None, "Fast food", "Street food"),
            collected_at=self.pick(*COLLECTION_DATES),
            data_source=self.pick(None, "places", "places_diverse"),
            **self.coordinates(),
        )

    def review_fields(self) -> dict:
        return {
            "author_name": self.pick(None, "Anonymous", "Ana", "Bo"),
            "author_url": self.pick(None, "", "u1", "u2", "u3", "u4"),
            "language": self.pick(None, "en", "fr", "ja"),
            "rating": self.pick(None, -1, 0, 1, 2, 3, 4, 4, 5, 5, 5, 6),
            "relative_time_description": self.pick(
                None, "an hour ago", "a week ago", "il y a 2 jours", "5 years ago"
            ),
            "text": self.pick(*TEXTS),
            "time": self.pick(
                None,
                0,
                -5,
                1704067199,
                1704067200,
                1710037799,
                1710037800,
                1712000000,
                1719000000,
            ),
        }

    def review(self) -> dict:
        base_row = review(
            None,
            self.pick(self.id(), "p0", "stray"),
            self.pick(*NAMES),
            self.pick(*CITIES),
        )
        return {
            **base_row,
            **self.review_fields(),
            "collected_at": self.pick(*COLLECTION_DATES),
            "data_source": "places",
        }

    def observation(self, number: int) -> dict:
        attributes = {
            "city": self.pick(*CITIES),
            "name": self.pick(None, "Chez Ana"),
            "price_level": self.pick(None, 1, 1),
        }
        arrived_at = RUN_TIME + timedelta(days=self.random.randrange(90))
        rating = self.pick(4.0, 4.0, 4.0, self.rating())
        day = self.pick(0, 0.25, 1, 30, 60)
        return observation(
            number,
            day,
            self.id(),
            rating,
            arrived_at=arrived_at,
            formatted_address="1 rue A",
            **attributes,
        )

    def business(self) -> dict:
        fields = {
            "id": self.id(),
            "name": self.pick(*NAMES),
            "rating": self.rating(),
            "phone": self.phone(),
        }
        optional_fields = self.with_gaps(
            price=self.pick("", "€", "$$$"),
            review_count=120,
            address="1 rue A",
            city="LYON",
        )
        return {
            **fields,
            **optional_fields,
            **self.coordinates(),
            "collected_at": "2024-06-01T10:00:00",
        }

    def business_review(self) -> dict:
        fields = self.with_gaps(
            review_id=self.id(),
            user_id="u",
            time_created="2024-01-01 00:00:00",
            text="good food",
        )
        return {
            **fields,
            "business_id": self.id(),
            "rating": self.pick(None, 0, 1, 4, 5),
            "collected_at": "x",
        }

    def place_json(self) -> dict:
        return self.with_gaps(
            place_id=self.id(),
            name=self.pick(*NAMES, *(f"Venue {i}" for i in range(20))),
            rating=self.pick(3, 4.5),
            user_ratings_total=self.pick(7, 150),
            price_level=2,
            formatted_address=self.pick(" 1 rue A ", "null"),
            website="https://a.example/",
            types=self.pick([], ["bar"], ["restaurant", "food"]),
            geometry=self.with_gaps(
                location=self.with_gaps(lat=self.pick(1.5, 1e-7), lng=-2.25)
            ),
            opening_hours=self.with_gaps(
                weekday_text=self.pick([], ["Monday: 9–17", "l'été"])
            ),
            reviews=self.some(lambda: self.with_gaps(**self.review_fields()), 3),
            photos=[{"width": 1}],
        )

    def business_json(self) -> dict:
        return self.with_gaps(
            id=self.id(),
            name=self.pick(*NAMES),
            rating=self.pick(3.5, 4, 5.0),
            review_count=9,
            price="$$",
            is_closed=self.pick(True, False),
            categories=self.some(
                lambda: self.with_gaps(title=self.pick("Tapas", "Bar"), alias="a"), 3
            ),
            location=self.with_gaps(
                display_address=["1 rue A", "Lyon"], city="Bron", zip_code="06900"
            ),
            coordinates=self.with_gaps(latitude=1.5, longitude=2.5),
        )

    def attempts(self, endpoint: str, make_body, **request) -> list[dict]:
        """Generate responses for one or two attempts at a request, including failures and deliberately malformed bodies."""
        responses = []
        for _ in range(self.pick(1, 1, 2)):
            body = {
                "status": self.pick(*["OK"] * 20, "ok", "DENIED", None),
                "error_message": "no",
                **make_body(),
            }
            payload = json.dumps(
                body, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
            )
            payload = self.pick(
                *[payload] * 50,
                None,
                "",
                "<html>",
                "[]",
                payload[:-1],
                payload + "x",
                f"[{payload}]",
            )
            received_at = request["snapshot_ts"] + timedelta(
                seconds=self.pick(0, 1, 900, 901, 90_000)
            )
            status = self.pick(*[200] * 25, 500, None)
            country = self.pick("B", "A")
            responses.append(
                make_response(
                    endpoint,
                    payload,
                    http_status=status,
                    received_at=received_at,
                    country=country,
                    **request,
                )
            )
        return responses

    def run(self, **run_fields) -> list[dict]:
        def make_place_search_body() -> dict:
            return self.with_gaps(
                results=self.some(self.place_json, 20),
                next_page_token=self.pick("t", "t", "t", ""),
            )

        def make_business_reviews_body() -> dict:
            user = self.with_gaps(id="u", name="Bo", review_count=2)
            reviews = self.some(
                lambda: self.with_gaps(
                    id="r", text=self.pick(*TEXTS), rating=4, user=user
                ),
                3,
            )
            return self.with_gaps(reviews=reviews)

        if run_fields["collector"] == "business":
            search_spec = (
                "business_search",
                lambda: self.with_gaps(businesses=self.some(self.business_json, 4)),
            )
            details_spec = ("business_reviews", make_business_reviews_body)
        else:
            search_spec = ("place_search", make_place_search_body)
            details_spec = (
                "place_details",
                lambda: self.with_gaps(result=self.place_json()),
            )
        pages = [
            (query_idx, page)
            for query_idx in (0, 1, 2, 3, 9)
            for page in range(1, self.pick(2, 3, 9))
        ]
        pages += [(None, 1), (0, None)]
        responses_per_request = [
            self.attempts(*search_spec, query_idx=query_idx, page=page, **run_fields)
            for query_idx, page in pages
        ]
        responses_per_request += [
            self.attempts(*details_spec, request_id=self.id(), **run_fields)
            for _ in range(30)
        ]
        return list(itertools.chain(*responses_per_request))

    def snapshot(self, city: str, entity: str, family: str, timestamp: str) -> dict:
        columns = SNAPSHOT_LAYOUTS[entity, family][: self.pick(None, -2)]
        rows = self.some(
            self.restaurant if entity == "restaurants" else self.review, 25
        )
        for row in rows:
            row.update(
                self.pick(
                    {},
                    {},
                    {"rating": "4,5"},
                    {"rating": "2.0", "price_level": "2.5", "time": "17.0"},
                )
            )
        content = self.pick(
            *[to_csv_text(columns, rows, self.pick("\n", "\r\n"))] * 8, ""
        )
        return make_snapshot_file(
            f"{entity}_{family}_{timestamp}.csv",
            content,
            city,
            self.pick(-3, -1, -1, 2),
        )

    def snapshot_files(self) -> list[dict]:
        files = [
            self.snapshot(
                city, entity, self.pick("standard", "standard", "diverse"), timestamp
            )
            for city in CITIES
            for entity in ("restaurants", "reviews")
            for timestamp in ("20240310_023000", "20240230_080000", "20240601_080000")
        ]
        nonstandard_names = (
            "reviews_diverse_20240701_000000.csv.tmp",
            "restaurants_20240701_000000.csv",
            "notes.json",
        )
        unpaired_snapshot = self.snapshot(
            "Nice", "restaurants", "standard", "20240601_080000"
        )
        files += [
            make_snapshot_file(name, "x,y\n1,2\n", day=5) for name in nonstandard_names
        ]
        return [*files, unpaired_snapshot, make_snapshot_file("a.txt", city="Pau")]

    def write(self, data_dir: Path) -> None:
        """Write all input tables to `data_dir` as Parquet."""
        runs = [
            self.run(
                collector=collector,
                city=city,
                snapshot_ts=RUN_TIME + timedelta(days=day),
            )
            for collector in ("standard", "diverse", "business")
            for city, day in (
                (CITIES[0], 0),
                (CITIES[0], 1),
                (CITIES[1], 0),
                (CITIES[2], 0),
            )
        ]
        tables = {
            "raw_restaurants": self.with_repeats(
                [self.restaurant() for _ in range(70)]
            ),
            "raw_reviews": self.with_repeats([self.review() for _ in range(600)]),
            "restaurant_snapshots": self.with_repeats(
                [self.observation(i) for i in range(200)]
            ),
            "raw_businesses": self.with_repeats([self.business() for _ in range(30)]),
            "raw_business_reviews": self.with_repeats(
                [self.business_review() for _ in range(80)]
            ),
            "api_responses": self.with_repeats(list(itertools.chain(*runs))),
            "snapshot_files": self.snapshot_files(),
            "function_invocations": self.with_repeats(
                [self.invocation(i) for i in range(120)]
            ),
            "search_strategies": strategies(3, 5, 0, 4),
        }
        for name, rows in tables.items():
            write_rows(data_dir / f"{name}.parquet", name, rows)

    def invocation(self, number: int) -> dict:
        offset_seconds = self.random.randrange(60) * 150 + self.pick(0, 0, 0.001)
        outcome = {
            "is_error": self.pick(None, False, True, True),
            "duration": self.pick(None, 12.5, 900_000.0),
        }
        return invocation(
            number,
            offset_seconds,
            function_name=self.pick("collector", "orchestrator"),
            **outcome,
        )
