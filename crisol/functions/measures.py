"""Unit conversion for sizes, volumes and weights, which the ERP sends as text plus a unit."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A *([0-9]{1,12}(?:[.,][0-9]{1,12})?) *\z"

# Conversion factors to centimetres, cubic centimetres and grams.
CENTIMETRES = {"MM": 0.1, "CM": 1.0, "M": 100.0}
CUBIC_CENTIMETRES = {"CM3": 1.0, "ML": 1.0, "L": 1000.0}
GRAMS = {"G": 1.0, "KG": 1000.0}


@dataclass(frozen=True)
class Measure:
    """A numeric field, its unit field, and the conversion factor for each supported unit."""

    number_field: str
    unit_field: str
    factors: Mapping[str, float]

    def value(self) -> Column:
        """Convert to the base unit; null unless the value is a positive number in a known unit."""
        number_text = F.regexp_extract(self.number_field, NUMBER_PATTERN, 1)
        number = F.translate(number_text, ",", ".").try_cast("double")
        factor_map = F.create_map(
            *(F.lit(item) for pair in self.factors.items() for item in pair)
        )
        factor = F.try_element_at(factor_map, F.upper(F.trim(self.unit_field)))
        return F.when(number > 0, number * factor)


MEASURES = {
    "length_cm": Measure("largo", "unidadlongitud", CENTIMETRES),
    "width_cm": Measure("ancho", "unidadlongitud", CENTIMETRES),
    "height_cm": Measure("alto", "unidadlongitud", CENTIMETRES),
    "volume_cm3": Measure("volumen", "unidadvolumen", CUBIC_CENTIMETRES),
    "weight_g": Measure("pesobruto", "unidadpeso", GRAMS),
}
