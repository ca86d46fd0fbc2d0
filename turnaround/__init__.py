"""Vacancy and turnaround analytics for property registers, built on Spark.

The package reads property, tenancy, void and key-handover registers plus a
versioned table of day-offset rules, derives the periods in which a property
had no tenant, classifies each empty day as tenantable or untenantable, and
measures turnaround against day-count targets for any reporting window.

Modules:

* ``sources``   -- declared source schemas, readers, staging, rules, sinks.
* ``functions`` -- column expressions (date parsing, IDs, labels).
* ``operators`` -- domain-free interval operators (bucketed neighbours,
  nearest match, overlap pairs, coverage sweep, global numbering).
* ``plans``     -- the vacancy model, measures, reports, checks, refresh.
* ``streaming`` -- continuous overlap exceptions.
* ``jobs``      -- ready-made jobs that read a folder of register tables.

Nothing runs at import time.
"""

from turnaround.settings import ModelSettings, ReportWindow

__all__ = ["ModelSettings", "ReportWindow"]
