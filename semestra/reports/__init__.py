"""Reports on the activity logs: the portal, its departments, courses, grades and engagement."""
