-- Final streamed sector close panel: equal to the batch refresh over all bars.
{refresh_sector_closes}
