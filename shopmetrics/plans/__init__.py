"""Reports and analyses over the star schema, the visits and the catalogue."""
