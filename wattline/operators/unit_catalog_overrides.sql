-- The catalog itself when no overrides are given.
SELECT pointName, Units FROM point_units
