"""incidentlens: Spark jobs for dated, geolocated incident reports.

Raw daily extracts and their lookup sheets become a cleaned, enriched
incidents table assigned to census tracts (``plans.prepare``); dashboard
outputs, feed audits, time series, area statistics, spatial diagnostics and
models are DataFrame plans over it (``plans``); ``jobs`` wires them to a
folder of input tables, and ``streaming`` runs the preparation and counts
continuously over a landing folder of extracts.
"""

__version__ = "0.1.0"
