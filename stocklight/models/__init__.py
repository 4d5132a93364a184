"""The availability mart and its upstream models. Each is a function from staged tables to a DataFrame."""

# Join and grouping keys for stock, demand and supply at the two grains used by the models.
LOCATION_KEY = ["material", "plant", "storage_location"]
MATERIAL_PLANT_KEY = ["material", "plant"]
