"""Multi-step jobs: table layouts, loading with quarantine, and the resumable refresh."""
