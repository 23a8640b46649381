"""Clinifeed incrementally loads clinics' pipe-delimited consultation feeds into tables."""

from clinifeed.countries import DEFAULT_COUNTRIES, Countries, Country
from clinifeed.operators.constraints import ConstraintViolation
from clinifeed.operators.latest import MergePolicy
from clinifeed.operators.screening import Rules
from clinifeed.plans.etl import run, run_records
from clinifeed.plans.load import load
from clinifeed.plans.maintenance import compact, retract
from clinifeed.plans.validate import (
    RefusedDelivery,
    delivery_report,
    preprocess,
    validate,
)
from clinifeed.session import build_session
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.staging import BatchConflict, Staging
from clinifeed.tables.views import register_views

__all__ = [
    "DEFAULT_COUNTRIES",
    "BatchConflict",
    "ConstraintViolation",
    "Countries",
    "Country",
    "CountryTables",
    "CurrentCountry",
    "MergePolicy",
    "RefusedDelivery",
    "Rules",
    "Staging",
    "Warehouse",
    "build_session",
    "compact",
    "delivery_report",
    "load",
    "preprocess",
    "register_views",
    "retract",
    "run",
    "run_records",
    "validate",
]
