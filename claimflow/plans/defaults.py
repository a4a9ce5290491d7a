"""Default parameters of the jobs.

``AS_OF`` stands in for the wall clock: jobs that compare against "now" take an explicit
``as_of`` so that re-running them gives the same answer. The default is the first instant
after the period the stored logs cover.
"""

from datetime import datetime

AS_OF = datetime(2024, 4, 1)
