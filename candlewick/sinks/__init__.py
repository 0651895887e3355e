"""Writers: capture files, bar archive, serving table and broker publishing."""
