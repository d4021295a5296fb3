"""Market settings shared by every operator.

All business constants of the rental-listing market live in one frozen object so
that another market only needs another ``MarketConfig``.  Operators take the
config as an argument and default to ``DEFAULT``.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass


def _build_digit_tables() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent.

    Built from the Unicode database rather than listed: ``translate`` with these
    two strings turns Arabic-Indic, Devanagari, full-width ... digits into 0-9.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _build_whitespace() -> str:
    """All characters Python treats as white space, used for trimming."""
    return "".join(chr(cp) for cp in range(0, 0x3001) if chr(cp).isspace())


UNICODE_DIGITS, ASCII_DIGITS = _build_digit_tables()
WHITESPACE = _build_whitespace()


@dataclass(frozen=True)
class MarketConfig:
    # Listing site root; valid listing links start with it.
    site_prefix: str = "https://www.annonces-immo.example"

    # The ten major cities (canonical spelling).
    major_cities: tuple[str, ...] = (
        "Casablanca", "Rabat", "Marrakech", "Fès", "Tanger",
        "Agadir", "Meknès", "Oujda", "Kénitra", "Tétouan",
    )

    # Scraper artefacts that are not cities, as matched by the cleaning filter.
    clean_artefact_cities: tuple[str, ...] = (
        "Cours Et Formations", "COURS ET FORMATIONS", "cours et formations", "STAGES", "Stages",
    )
    # Artefact spellings reported by the pre-clean and post-clean rule suites.
    suite_artefact_cities: tuple[str, ...] = (
        "COURS ET FORMATIONS", "Cours Et Formations", "cours et formations",
    )
    # Artefact spellings excluded from the dashboard rows.
    dashboard_artefact_cities: tuple[str, ...] = ("COURS ET FORMATIONS", "Cours Et Formations")
    # Artefacts after trimming and upper-casing (bronze rules, analysis base).
    upper_artefact_cities: tuple[str, ...] = ("COURS ET FORMATIONS", "STAGES")

    # District values meaning "no district" (compared lower-cased).
    district_placeholders: tuple[str, ...] = (
        "toute la ville", "tout la ville", "autre secteur", "toutes les villes",
        "non précisé", "espace de coworking à casablanca",
    )
    # Spellings of the city centre (compared lower-cased) and their canonical form.
    centre_aliases: tuple[str, ...] = ("centre ville", "centre-ville", "centreville", "centre")
    centre_label: str = "Centre Ville"
    # French particles kept lower-case inside district names.
    particles: tuple[str, ...] = ("de", "du", "la", "le", "les", "au", "aux", "en", "et", "sur")

    # Floor texts meaning "unknown".
    floor_unknown: tuple[str, ...] = ("", "Non précisé", "Non precis")
    floor_max: int = 50
    floor_ground_label: str = "Non précisé"

    # Price bands: (upper bound exclusive, label) in ascending order; the last label has no bound.
    daily_bands: tuple[tuple[float, str], ...] = (
        (200, "Très Bas"), (400, "Bas"), (800, "Moyen"), (1500, "Élevé"),
    )
    monthly_bands: tuple[tuple[float, str], ...] = (
        (3000, "Très Bas"), (6000, "Bas"), (12000, "Moyen"), (25000, "Élevé"),
    )
    sale_bands: tuple[tuple[float, str], ...] = (
        (300000, "Bas"), (800000, "Moyen"), (2000000, "Élevé"),
    )
    top_band: str = "Luxe"
    unknown_band: str = "Inconnu"
    band_order: tuple[str, ...] = ("Très Bas", "Bas", "Moyen", "Élevé", "Luxe")

    # Price types.
    price_types: tuple[str, ...] = ("mensuel", "journalier", "journalier_suspect", "inconnu")
    basic_price_types: tuple[str, ...] = ("mensuel", "journalier", "inconnu")
    default_price_type: str = "mensuel"
    suspect_type: str = "journalier_suspect"

    # Daily-rental detection thresholds for monthly prices.
    daily_threshold_major: float = 1000.0
    daily_threshold_other: float = 400.0

    # Cleaning filters.
    min_price: float = 200.0
    max_monthly_price: float = 150000.0
    max_surface: float = 800.0
    trim_low: float = 0.01
    trim_high: float = 0.99
    trim_min_values: int = 30
    count_max: int = 32767

    # Words in a listing title that mean a daily rental (substring match, lower-cased).
    daily_words: tuple[str, ...] = (
        "jour", "journée", "quotidien", "quotidiennement", "vacances", "nuit", "nuitée", "week-end",
    )
    # Words that disqualify a 'district, city' text (substring match, lower-cased).
    location_stop_words: tuple[str, ...] = (
        "vendre", "louer", "categorie", "annonce", "immobilier", "appartement", "maison", "villa",
        "terrain", "bureau", "riad", "local", "ferme", "résidentiel", "commercial", "femmes",
        "ménage", "service", "agent", "agence", "contact", "appel", "whatsapp", "référence",
        "ref", "code",
    )
    # Words a rental listing link must contain (case-sensitive), and the rental markers.
    link_property_words: tuple[str, ...] = (
        "appartement", "appartements", "maison", "maisons", "villa", "villas", "studio",
        "studios", "bureau", "bureaux", "riad", "local", "immobilier", "louer",
    )
    link_rental_words: tuple[str, ...] = ("louer", "location")
    known_run_stop: int = 5

    # Title keywords for the model flags and the property type.
    furnished_word: str = "meubl"
    office_words: tuple[str, ...] = ("bureau", "local", "plateau", "commercial", "professionnel")

    # Region of the five main cities, for the consistency check.
    main_city_regions: tuple[tuple[str, str], ...] = (
        ("Casablanca", "Casablanca-Settat"),
        ("Rabat", "Rabat-Salé-Kénitra"),
        ("Marrakech", "Marrakech-Safi"),
        ("Fès", "Fès-Meknès"),
        ("Tanger", "Tanger-Tétouan-Al Hoceïma"),
    )
    # Allowed region labels of the clean table.
    region_labels: tuple[str, ...] = (
        "Casablanca-Settat", "Rabat-Salé-Kénitra", "Marrakech-Safi", "Fès-Meknès",
        "Tanger-Tétouan-Al Hoceïma", "Souss-Massa", "Oriental", "Béni Mellal-Khénifra",
        "Drâa-Tafilalet", "Dakhla-Oued Ed-Dahab", "Laâyoune-Sakia El Hamra",
        "Guelmim-Oued Noun", "Autre",
    )
    default_region: str = "Autre"

    # Model features in their fixed order, and the target.
    model_features: tuple[str, ...] = (
        "log_surface", "surface_m2", "nb_chambres", "nb_salles_bain", "total_rooms",
        "is_meuble", "is_bureau", "is_grande_ville", "has_surface", "ville_target_enc",
        "categorie_prix_enc", "prix_type_enc",
    )
    target: str = "log_prix"
    seed: int = 42


DEFAULT = MarketConfig()

# The 17 columns of the current clean listing table, in order.
CLEAN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"), ("titre", "string"), ("prix", "double"), ("prix_type", "string"),
    ("ville", "string"), ("quartier", "string"), ("surface_m2", "double"),
    ("nb_chambres", "int"), ("nb_salles_bain", "int"), ("etage", "string"),
    ("lien", "string"), ("scraped_at", "timestamp_ntz"), ("prix_par_m2", "double"),
    ("categorie_prix", "string"), ("region_label", "string"), ("is_grande_ville", "boolean"),
    ("loaded_at", "timestamp_ntz"),
)
