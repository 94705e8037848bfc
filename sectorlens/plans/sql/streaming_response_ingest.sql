-- Final streamed valuation panel: equal to the batch refresh over all responses.
{refresh_valuations}
