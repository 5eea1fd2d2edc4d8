"""Pure DataFrame-to-DataFrame transforms: cleaning, conforming, joins, profiles, sketches."""
