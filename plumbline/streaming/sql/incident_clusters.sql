-- The 90-day windows with at least five incidents.
from incident_windows where incidents >= 5
