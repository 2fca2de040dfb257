"""Jobs that process rows already loaded into staging."""
