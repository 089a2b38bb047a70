"""Population, building and insurance exposure by area, by province and around earthquakes."""
