"""Input table schemas. No schema is inferred; README.md explains the Turkish column names."""

from __future__ import annotations

# Earthquake attributes common to all sources, in the column order of the published catalogue.
REPORT_COLUMNS = (
    "tarih",
    "buyukluk",
    "derinlik_km",
    "enlem",
    "boylam",
    "yer",
    "kaynak",
)
NUMERIC_COLUMNS = ("buyukluk", "derinlik_km", "enlem", "boylam")
# Source-specific key for an earthquake, shared by its revisions and duplicate reports.
EVENT_KEY = ("kaynak", "event_code")

REPORT_SCHEMA = "tarih timestamp, buyukluk double, derinlik_km double, enlem double, boylam double, yer string, kaynak string"
QUAKES_SCHEMA = (
    f"record_id bigint, event_code string, {REPORT_SCHEMA}, received_at timestamp"
)
RESPONSES_SCHEMA = "response_id bigint, fetched_at timestamp, body string"
CATALOG_FILES_SCHEMA = "file_id bigint, folder string, file_name string, body string"
PROVINCES_SCHEMA = "il string, rings array<array<struct<x: double, y: double>>>"
DISTRICTS_SCHEMA = "district_id bigint, name_1 string, name_2 string, geojson string"
PROVINCE_ALIASES_SCHEMA = "spelling string, il string"
POPULATION_SCHEMA = (
    "area_id bigint, il string, nufus_2023 bigint, enlem double, boylam double"
)
BUILDING_STOCK_SCHEMA = "area_id bigint, il string, bina_sayisi bigint, eski_bina_orani double, depreme_dayanikli_oran double"
INSURANCE_SCHEMA = "area_id bigint, il string, polife_sayisi bigint, penetrasyon_oran double, ort_tazminat_tl bigint"

TABLE_SCHEMAS = {
    "quakes": QUAKES_SCHEMA,
    "afad_responses": RESPONSES_SCHEMA,
    "usgs_responses": RESPONSES_SCHEMA,
    "catalog_files": CATALOG_FILES_SCHEMA,
    "provinces": PROVINCES_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "province_aliases": PROVINCE_ALIASES_SCHEMA,
    "population": POPULATION_SCHEMA,
    "building_stock": BUILDING_STOCK_SCHEMA,
    "insurance": INSURANCE_SCHEMA,
}
