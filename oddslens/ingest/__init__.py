"""Transform raw archives and stored responses into clean, typed tables."""
