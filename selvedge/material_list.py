"""Default material classification. Edit this mapping, or pass a custom one to the material operators."""

# Full material names in lowercase. Unlisted materials are unclassified.
MATERIAL_LIST = {
    "synthetic": (
        "acetate",
        "acrylic",
        "elastane",
        "nylon",
        "polyamide",
        "polyester",
        "pvc",
        "recycled polyester",
        "spandex",
    ),
    "natural": (
        "cashmere",
        "cotton",
        "down",
        "hemp",
        "leather",
        "linen",
        "merino wool",
        "organic cotton",
        "silk",
        "wool",
    ),
}
