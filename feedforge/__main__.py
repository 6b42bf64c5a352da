from feedforge.cli import main

main()
